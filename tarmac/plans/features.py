"""Raw flight versions to the labelled feature table, for every origin airport at once.

Physical plan:

1. Current versions (one shuffle on ``flight_id``), NaN cleaned, calendar
   fields; stored because seven statistics read it.
2. Small statistics by route, origin, carrier, month and hour, each a
   partial aggregate over the stored table, sized in one job and joined
   back by broadcast when small enough.
3. The aircraft-rotation window, the one full shuffle of the flights, split
   by (origin, tail, month) so no aircraft makes a task hot; stored because
   the per-origin statistics read it.
4. One per-origin pass for every median, minimum and maximum, then the
   scores; one per-origin pass for the congestion thresholds, then labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import DEFAULT, Settings
from tarmac.operators import features as fx
from tarmac.operators.joins import attach, bounded, bounded_all
from tarmac.operators.labels import congestion_thresholds, with_congestion_label, with_disruption_label
from tarmac.session import scratch_path
from tarmac.sources.flights import with_all_columns, with_clean_values


def prepared_flights(current: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Current flights with NaN as null and the calendar and clock fields."""
    return fx.with_calendar(with_clean_values(current), settings)


def stored(df: DataFrame, name: str, enabled: bool = True) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and continue from the stored copy.

    A Parquet copy cuts the lineage (a lost executor never forces a
    recomputation from the raw feed) and later reads prune columns.
    """
    if not enabled:
        return df
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def group_statistics(base: DataFrame, settings: Settings = DEFAULT, names=None) -> dict[str, DataFrame]:
    """Route, airport, carrier, month and hour statistics of prepared flights, sized in one job.

    ``names`` limits the result to some of: routes, taxi, carrier, season, traffic.
    """
    wanted = set(names or ("routes", "taxi", "carrier", "season", "traffic"))
    tables = {}
    if "routes" in wanted:
        tables["routes"] = fx.route_statistics(base, settings)
    if "taxi" in wanted:
        tables["taxi"] = fx.origin_taxi_quantiles(base, settings)
    if "carrier" in wanted:
        tables["carrier"] = fx.carrier_delay_rates(base, settings)
    if "season" in wanted:
        tables["season"] = fx.month_weather_rates(base)
    if "traffic" in wanted:
        tables.update(fx.traffic_statistics(base))
    return bounded_all(tables)


def joined_features(base: DataFrame, stats: dict[str, DataFrame], settings: Settings = DEFAULT,
                    rotation: DataFrame | None = None) -> DataFrame:
    """Prepared flights with rotation and every group statistic attached.

    ``rotation`` replaces the rotation window's input when the predecessors of
    these flights live in another table (see :func:`enriched_against`).
    """
    f = fx.with_rotation(base, settings) if rotation is None else rotation
    f = fx.with_taxi_features(f, settings, quantiles=stats["taxi"])
    f = fx.with_hourly_traffic(f, stats)
    f = fx.with_route_statistics(f, stats["routes"], checked=True)
    f = fx.with_carrier_rate(f, settings, rates=stats["carrier"])
    f = fx.with_seasonality(f, rates=stats["season"])
    return fx.with_taxiin_excess(f)


def origin_statistics(joined: DataFrame) -> DataFrame:
    """Per origin: medians of the reliability rates and ranges of every scaled column."""
    return fx.origin_medians_and_ranges(joined, fx.RELIABILITY_COLUMNS, fx.RELIABILITY_COLUMNS + fx.CONGESTION_SCALED)


def with_scores(joined: DataFrame, origin: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Reliability, weather and congestion scores, from a size-checked per-origin table."""
    f = attach(joined, origin, ["Origin"], checked=True)
    f = fx.with_delay_risk_index(f, settings, stats=origin)
    f = fx.with_weather_history(f, settings)
    f = fx.with_congestion_score(f, settings, stats=origin)
    return f.drop(*[c for c in f.columns if c.startswith(("_med_", "_min_", "_max_"))])


def scored_features(joined: DataFrame, origin: DataFrame, settings: Settings = DEFAULT,
                    thresholds: DataFrame | None = None) -> DataFrame:
    """All scores and both labels, from size-checked per-origin tables."""
    f = with_disruption_label(with_scores(joined, origin, settings), settings)
    if thresholds is None:
        thresholds = bounded(congestion_thresholds(f, settings))
    return with_congestion_label(f, settings, thresholds=thresholds, checked=True)


#: What the group statistics and joined features read of the prepared flights.
JOIN_INPUTS = (
    "flight_id", "Origin", "Dest", "UniqueCarrier", "TailNum", "FlightNum", "flight_date", "Month", "DepTime", "ArrTime", "DepHour", "ArrHour",
    "ArrDelay", "TaxiOut", "TaxiIn", "Cancelled", "NASDelay", "WeatherDelay",
)
#: What the scores and labels read of the joined features.
SCORE_INPUTS = (
    "flight_id", "Origin", *fx.RELIABILITY_COLUMNS, *fx.CONGESTION_SCALED, "system_congestion_score", "wx_route_delay_rate",
    "wx_has_history", "wx_seasonality", "ArrDelay", "WeatherDelay", "Cancelled", "Diverted", "NASDelay",
)


def only(df: DataFrame, *columns: str) -> DataFrame:
    """Those of the named columns that a table has, in the table's order."""
    return df.select(*[c for c in df.columns if c in columns])


def enriched_flights(current: DataFrame, settings: Settings = DEFAULT, materialize: bool = True,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Prepared flights with every feature and both labels, before the final projection.

    Optional columns may be missing from ``current``; the features that need them then have fixed values.
    ``columns`` names those that the caller reads. Others may be missing from the result, and what only
    they need is neither shuffled nor stored.
    """
    absent = fx.absent_columns(current)
    base = prepared_flights(with_all_columns(current), settings)
    if columns is not None:
        base = only(base, *JOIN_INPUTS, *SCORE_INPUTS, *columns)
    base = stored(base, "prepared-flights", materialize)
    f = fx.with_fixed_features(joined_features(base, group_statistics(base, settings), settings), absent)
    if columns is not None:
        f = only(f, *SCORE_INPUTS, *columns)
    f = stored(f, "flight-features", materialize)
    return fx.with_fixed_features(scored_features(f, bounded(origin_statistics(f)), settings), absent)


def feature_statistics(current: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All group statistics behind a feature build as one long table, for scoring against a fixed reference.

    One row per group and statistic: scope (ROUTE, CARRIER, MONTH, DEP_HOUR, ARR_HOUR or
    ORIGIN), the group's keys, the statistic's name and its value, null if it is undefined.
    Every group belongs to an origin; flights without one, and groups lacking a key, are left out.
    """
    flights = with_all_columns(current).where("Origin is not null")
    base = stored(only(prepared_flights(flights, settings), *JOIN_INPUTS, *SCORE_INPUTS), "prepared-flights")
    stats = group_statistics(base, settings)
    joined = stored(only(joined_features(base, stats, settings), *SCORE_INPUTS), "flight-features")
    origin = bounded(origin_statistics(joined))
    thresholds = congestion_thresholds(with_scores(joined, origin, settings), settings)

    names = {"origin_hourly_density": "flights_origin_hour"}
    own = {f"median_{c}": f"_med_{c}" for c in fx.RELIABILITY_COLUMNS}
    own |= {f"{k}_{names.get(c, c)}": f"_{k}_{c}" for c in fx.RELIABILITY_COLUMNS + fx.CONGESTION_SCALED for k in ("min", "max")}
    own |= {"taxiout_p10": "taxiout_p10", "taxiout_p25": "taxiout_p25", "congestion_p60": "p60", "congestion_p85": "p85"}
    origins = origin.join(stats["taxi"], "Origin", "left").join(thresholds, "Origin", "left")
    same = lambda *columns: {c: c for c in columns}
    routes = same("route_mean_delay", "route_delay_std", "route_cancel_rate", "wx_route_delay_rate", "taxiin_p25")
    scopes = [
        ("ROUTE", stats["routes"], routes, {}),
        ("CARRIER", stats["carrier"], same("carrier_delay_rate"), {}),
        ("MONTH", stats["season"], same("wx_seasonality"), {}),
        ("DEP_HOUR", stats["hours"], same("flights_origin_hour", "system_congestion_score"), {"hour": "DepHour"}),
        ("ARR_HOUR", stats["dest_hours"], same("dest_hourly_density"), {"hour": "ArrHour"}),
        ("ORIGIN", origins, own, {}),
    ]
    keys = {"Origin": "string", "Dest": "string", "UniqueCarrier": "string", "Month": "int", "flight_date": "date", "hour": "int"}
    tables = []
    for scope, table, values, renamed in scopes:
        own_keys = [(F.col(renamed.get(k, k)) if renamed.get(k, k) in table.columns else F.lit(None)).cast(t).alias(k) for k, t in keys.items()]
        pairs = F.array(*[F.struct(F.lit(name).alias("statistic"), F.col(c).cast("double").alias("value")) for name, c in values.items()])
        tables.append(table.select(F.lit(scope).alias("scope"), *own_keys, F.inline(pairs)))
    return reduce(DataFrame.unionByName, tables)


def model_features(prepared: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The model's inputs for stored prepared flights, from the statistics of these flights alone."""
    f = joined_features(prepared, group_statistics(prepared, settings), settings)
    f = stored(only(f, *SCORE_INPUTS, *fx.NUMERIC_FEATURES, *fx.CATEGORICAL_FEATURES), "flight-features")
    return with_scores(f, bounded(origin_statistics(f)), settings).select(*fx.NUMERIC_FEATURES, *fx.CATEGORICAL_FEATURES)


REFERENCE_TABLES = ("routes", "taxi", "carrier", "season", "hours", "dest_hours", "hour_extremes", "origin", "thresholds")


def store_reference(current: DataFrame, path: str, settings: Settings = DEFAULT) -> None:
    """Compute and store the statistics of a reference set of flights, and its prepared flights."""
    prepared_flights(current, settings).write.mode("overwrite").parquet(f"{path}/flights")
    base = current.sparkSession.read.parquet(f"{path}/flights")
    stats = group_statistics(base, settings)
    f = stored(only(joined_features(base, stats, settings), *SCORE_INPUTS), "reference-features")
    origin = bounded(origin_statistics(f))
    tables = {**stats, "origin": origin, "thresholds": congestion_thresholds(with_scores(f, origin, settings), settings)}
    for name in REFERENCE_TABLES:
        tables[name].write.mode("overwrite").parquet(f"{path}/{name}")


def load_reference(spark, path: str) -> dict[str, DataFrame]:
    """The stored reference statistics, size-checked for broadcast, and the reference flights."""
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in REFERENCE_TABLES}
    out = bounded_all(tables)
    out["flights"] = spark.read.parquet(f"{path}/flights")
    return out


def enriched_against(current: DataFrame, reference: dict[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """Features of new flights computed with a stored reference's statistics.

    A new flight's aircraft predecessor may be a reference flight, so the
    rotation window runs over the new flights plus the reference flights of
    the same (origin, tail), without reference copies of the new flights.
    """
    base = prepared_flights(current, settings)
    keys = bounded(base.select("Origin", "TailNum").where(F.col("TailNum").isNotNull()).distinct())
    ids = bounded(base.select("flight_id").distinct())
    context = (
        reference["flights"].join(keys, ["Origin", "TailNum"], "left_semi").join(ids, "flight_id", "left_anti")
        .select(*base.columns)
        .withColumn("_new", F.lit(False))
    )
    both = base.withColumn("_new", F.lit(True)).unionByName(context)
    rotated = fx.with_rotation(both, settings).where(F.col("_new")).drop("_new")
    joined = joined_features(base, reference, settings, rotation=rotated)
    return scored_features(joined, reference["origin"], settings, thresholds=reference["thresholds"])


def feature_table(enriched: DataFrame, columns: Sequence[str] = fx.FEATURE_TABLE_COLUMNS) -> DataFrame:
    """The 40 stored columns plus ``flight_id``, or some of them, with their declared types."""
    cols = []
    for c in columns:
        if c == "flight_id":
            cols.append(F.col(c).cast("long"))
        elif c in fx.INT_FEATURES:
            cols.append(F.col(c).cast("int").alias(c))
        elif c in fx.NUMERIC_FEATURES or c == "ArrDelay":
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return enriched.select(*cols)


def build_features(current: DataFrame, settings: Settings = DEFAULT, materialize: bool = True,
                   columns: Sequence[str] = fx.FEATURE_TABLE_COLUMNS) -> DataFrame:
    """The labelled feature table of every current flight, or some of its columns."""
    return feature_table(enriched_flights(current, settings, materialize, columns), columns)


def write_features(features: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Overwrite the stored feature table, partitioned by origin airport for partition pruning.

    Rows are brought together by origin, so that an airport has few files;
    adaptive execution splits a hub airport over several tasks.
    """
    (
        features.hint("rebalance", F.col("Origin"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("Origin")
        .parquet(path)
    )


def read_features(spark, path: str) -> DataFrame:
    """The stored feature table, columns in their stored order."""
    df = spark.read.parquet(path)
    return df.select(*fx.FEATURE_TABLE_COLUMNS)
