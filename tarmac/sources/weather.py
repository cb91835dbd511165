"""Stored weather-service responses and the typed snapshots parsed from them.

A response body is JSON whose ``current`` object holds the observation. The
body may be null, empty, truncated, an error object without ``current``, or
hold a key that is missing, an explicit JSON null, or a number written as a
quoted string. Parsing uses Spark's variant type, which tells a missing key
from a JSON null and reads numeric strings as numbers; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import KMH_TO_KNOTS
from tarmac.functions.weather import alert_level, alert_risk, runtime_risk

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("airport", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
CODE_SCHEMA = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("description", T.StringType())])

# Keys of the ``current`` object the snapshot reads, with the snapshot column each fills.
SNAPSHOT_KEYS = {
    "temperature_2m": "temperature_c",
    "wind_speed_10m": "wind_speed_10m",
    "wind_direction_10m": "wind_direction_deg",
    "precipitation": "precipitation_mm",
    "cloud_cover": "cloud_cover_pct",
    "weather_code": "weather_code",
}
ALERT_KEYS = ("wind_speed_10m", "precipitation", "cloud_cover", "weather_code")
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def read_weather_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CODE_SCHEMA).parquet(path)


def distinct_observations(payloads: DataFrame) -> DataFrame:
    """One row per obs_id; repeated responses are identical."""
    return payloads.dropDuplicates(["obs_id"])


def _doc() -> Column:
    return F.expr("try_parse_json(payload)")


def _raw(doc: Column, key: str) -> Column:
    """The value under ``current.key`` as a variant; SQL null when the key is missing."""
    return F.try_variant_get(doc, f"$.current.{key}", "variant")


def _number(doc: Column, key: str) -> Column:
    return F.try_variant_get(doc, f"$.current.{key}", "double")


def _whole(doc: Column, key: str) -> Column:
    """A whole number: numbers truncate toward zero, numeric strings read as their value."""
    as_number = F.try_variant_get(doc, f"$.current.{key}", "double")
    return as_number.try_cast("int")


def _is_json_null(raw: Column) -> Column:
    return raw.isNotNull() & F.is_variant_null(raw)


def _is_number(raw: Column) -> Column:
    return F.schema_of_variant(raw).rlike(NUMBER_TYPES)


def parse_snapshots(payloads: DataFrame) -> DataFrame:
    """Typed snapshot of each observation with the runtime weather risk score.

    A response fails when its body is not valid JSON or one of the six read
    keys holds a JSON null or an unreadable value; a failed snapshot carries
    the fallback values (8 kt wind, no precipitation, score 0.3). A response
    without ``current`` succeeds with every value null.
    """
    doc = _doc()
    rows = payloads.withColumn("_doc", doc)
    d = F.col("_doc")
    bad = d.isNull()
    for key in SNAPSHOT_KEYS:
        raw = _raw(d, key)
        unreadable = raw.isNotNull() & ~F.is_variant_null(raw) & _number(d, key).isNull()
        bad = bad | _is_json_null(raw) | unreadable
    ok = ~bad
    wind_kt = _number(d, "wind_speed_10m") * F.lit(KMH_TO_KNOTS)
    temp = _number(d, "temperature_2m")
    direction = _number(d, "wind_direction_10m")
    precip = _number(d, "precipitation")
    cloud = _number(d, "cloud_cover")
    code = _whole(d, "weather_code")
    out = rows.select(
        "obs_id",
        "airport",
        "observed_at",
        F.when(ok, temp).alias("temperature_c"),
        F.when(ok, wind_kt).otherwise(F.lit(8.0)).alias("wind_speed_kt"),
        F.when(ok, direction).alias("wind_direction_deg"),
        F.when(ok, precip).otherwise(F.lit(0.0)).alias("precipitation_mm"),
        F.when(ok, cloud).alias("cloud_cover_pct"),
        F.when(ok, code).alias("weather_code"),
        ok.alias("success"),
    )
    score = runtime_risk("wind_speed_kt", "precipitation_mm", "cloud_cover_pct", "weather_code")
    return out.withColumn(
        "wx_risk_score_runtime", F.when(F.col("success"), score).otherwise(F.lit(0.3))
    )


def ingest_weather(payloads: DataFrame) -> DataFrame:
    """One typed snapshot per distinct observation."""
    return parse_snapshots(distinct_observations(payloads))


def _describe(code: Column, codes: DataFrame, rows: DataFrame) -> DataFrame:
    # The code table is a fixed list of WMO codes, a few dozen rows.
    lookup = F.broadcast(codes.select(F.col("code").alias("_code"), F.col("description").alias("_desc")))
    return rows.withColumn("_c", code).join(lookup, F.col("_c") == F.col("_code"), "left")


def weather_descriptions(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """The WMO description of each observation's code; a missing code reads as 0 (clear sky)."""
    rows = distinct_observations(payloads).withColumn("_doc", _doc())
    d = F.col("_doc")
    raw = _raw(d, "weather_code")
    unavailable = d.isNull() | _is_json_null(raw)
    code = F.when(unavailable, F.lit(None).cast("int")).when(raw.isNull(), F.lit(0)).otherwise(_whole(d, "weather_code"))
    joined = _describe(code, codes, rows)
    description = (
        F.when(unavailable, F.lit("Unavailable")).when(F.col("_desc").isNull(), F.lit("Unknown")).otherwise(F.col("_desc"))
    )
    return joined.select("obs_id", F.col("_c").alias("weather_code"), description.alias("description"))


def weather_alerts(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """The dashboard's view of each distinct observation."""
    return alerts_from_rows(distinct_observations(payloads), codes)


def alerts_from_rows(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """The dashboard's view of each observation row: wind, description, alert score and level.

    A missing key reads as 0. A JSON null or a non-number in one of the four
    scored keys, or an unreadable body, fails the observation: score 0.3, no
    level, description 'Unavailable'.
    """
    rows = payloads.withColumn("_doc", _doc())
    d = F.col("_doc")
    bad = d.isNull()
    for key in ALERT_KEYS:
        raw = _raw(d, key)
        bad = bad | (raw.isNotNull() & (F.is_variant_null(raw) | ~_is_number(raw)))
    ok = ~bad

    def value(key: str) -> Column:
        return F.when(ok, F.coalesce(_number(d, key), F.lit(0.0)))

    code = F.when(ok, F.coalesce(_whole(d, "weather_code"), F.lit(0)))
    joined = _describe(code, codes, rows)
    wind_kt = value("wind_speed_10m") * F.lit(KMH_TO_KNOTS)
    scored = joined.select(
        "obs_id",
        "airport",
        "observed_at",
        wind_kt.alias("wind_speed_kt"),
        value("precipitation").alias("_precip"),
        value("cloud_cover").alias("_cloud"),
        F.col("_c"),
        F.col("_desc"),
        ok.alias("success"),
    )
    score = F.when(F.col("success"), alert_risk("wind_speed_kt", "_precip", "_cloud", "_c")).otherwise(F.lit(0.3))
    description = (
        F.when(~F.col("success"), F.lit("Unavailable"))
        .when(F.col("_desc").isNull(), F.lit("Unknown"))
        .otherwise(F.col("_desc"))
    )
    return scored.select(
        "obs_id",
        "airport",
        "observed_at",
        "wind_speed_kt",
        description.alias("description"),
        score.alias("score"),
        F.when(F.col("success"), alert_level(score)).alias("level"),
        "success",
    )
