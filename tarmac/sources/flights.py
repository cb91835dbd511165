"""Flight records as the carrier feed delivers them, and their current versions.

The feed may deliver a flight several times: an in-flight version before the
final one, exact repeats, and late corrections. ``current_flights`` keeps the
latest delivered version of every flight; everything downstream reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import DATE_FORMATS
from tarmac.functions.calendar import parse_date

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("Date", T.StringType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("DepTime", T.IntegerType()),
        T.StructField("ArrTime", T.IntegerType()),
        T.StructField("UniqueCarrier", T.StringType()),
        T.StructField("Airline", T.StringType()),
        T.StructField("FlightNum", T.IntegerType()),
        T.StructField("TailNum", T.StringType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("Org_Airport", T.StringType()),
        T.StructField("Dest_Airport", T.StringType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("ArrDelay", T.DoubleType()),
        T.StructField("TaxiOut", T.DoubleType()),
        T.StructField("TaxiIn", T.DoubleType()),
        T.StructField("Cancelled", T.IntegerType()),
        T.StructField("Diverted", T.IntegerType()),
        T.StructField("NASDelay", T.DoubleType()),
        T.StructField("WeatherDelay", T.DoubleType()),
    ]
)
FLIGHT_COLUMNS = tuple(f.name for f in FLIGHT_SCHEMA.fields)
DOUBLE_COLUMNS = tuple(f.name for f in FLIGHT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType))


def read_flight_records(spark: SparkSession, path: str, as_delivered: bool = False) -> DataFrame:
    """Stored flight versions, bound by column name to the declared schema.

    A column that the table lacks is null throughout, or left out with ``as_delivered``.
    """
    records = spark.read.schema(FLIGHT_SCHEMA).parquet(path)
    if not as_delivered:
        return records
    present = set(spark.read.parquet(path).columns)
    return records.select(*[c for c in FLIGHT_COLUMNS if c in present])


def with_all_columns(flights: DataFrame) -> DataFrame:
    """Flights with every declared column; those that the feed lacks are null."""
    absent = {f.name: F.lit(None).cast(f.dataType) for f in FLIGHT_SCHEMA.fields if f.name not in flights.columns}
    return flights.withColumns(absent) if absent else flights


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw flights from a CSV export with a header row.

    Every field is read as text and cast by name, since an explicit CSV schema
    would bind by position. Clock values go through double so that ``1829.0``
    reads as 1829; unreadable values become null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    present = set(raw.columns)
    cols = []
    for field in FLIGHT_SCHEMA.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if isinstance(field.dataType, T.IntegerType):
            value = F.expr(f"try_cast(try_cast(trim(`{field.name}`) AS DOUBLE) AS INT)")
        elif isinstance(field.dataType, T.StringType):
            value = F.col(f"`{field.name}`")
        else:
            value = F.expr(f"try_cast(trim(`{field.name}`) AS {field.dataType.simpleString()})")
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def current_flights(records: DataFrame) -> DataFrame:
    """The latest delivered version of each flight, all columns as stored.

    One shuffle on ``flight_id``; a flight has only a handful of versions, so
    no partition can grow hot. Exact repeats are identical rows, so whichever
    copy wins is the same row. The result is idempotent.
    """
    latest = Window.partitionBy("flight_id").orderBy(F.col("ingested_at").desc())
    return (
        records.withColumn("_version_rank", F.row_number().over(latest))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def with_clean_values(flights: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column, so comparisons treat both as missing."""
    return flights.select(
        *[
            F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
            if c in DOUBLE_COLUMNS
            else F.col(c)
            for c in flights.columns
        ]
    )


def write_current_flights(current: DataFrame, path: str) -> None:
    current.write.mode("overwrite").parquet(path)


# Reasons a current flight is quarantined on ingest.
BAD_DATE = "BAD_DATE"
BAD_DEP_TIME = "BAD_DEP_TIME"
BAD_ARR_TIME = "BAD_ARR_TIME"
NAN_DELAY = "NAN_DELAY"
NO_ROUTE = "NO_ROUTE"


def _bad_clock(c: str):
    t = F.col(c)
    return t.isNotNull() & ((t < 1) | (t > 2400) | (t % 100 >= 60))


def quarantine_reasons(current: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Current flights with a sorted array of the reasons each one is unusable."""
    reasons = F.array(
        F.when(parse_date("Date", formats).isNull(), F.lit(BAD_DATE)),
        F.when(_bad_clock("ArrTime"), F.lit(BAD_ARR_TIME)),
        F.when(_bad_clock("DepTime"), F.lit(BAD_DEP_TIME)),
        F.when(F.isnan(F.col("ArrDelay")), F.lit(NAN_DELAY)),
        F.when(F.col("Origin").isNull() | F.col("Dest").isNull(), F.lit(NO_ROUTE)),
    )
    return current.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(reasons))))


def validate_flights(current: DataFrame, formats=DATE_FORMATS) -> tuple[DataFrame, DataFrame]:
    """Split current flights into (quarantined with reasons, accepted unchanged)."""
    checked = quarantine_reasons(current, formats)
    bad = F.size("reasons") > 0
    quarantined = checked.where(bad)
    accepted = checked.where(~bad).drop("reasons")
    return quarantined, accepted
