"""Weather observations joined to airports and flights.

The as-of join is the classic stream-merge: flights and observations of one
airport are interleaved in time and each flight takes the last observation
before it. The merge window is split by airport and UTC day, so a hub with a
large share of the rows spreads over many tasks; a flight with no
observation yet on its day takes the latest one of an earlier day from a small
per-day table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION_FIELDS = (
    "obs_id",
    "observed_at",
    "wind_speed_kt",
    "precipitation_mm",
    "cloud_cover_pct",
    "weather_code",
    "wx_risk_score_runtime",
)


def latest_weather_by_airport(snapshots: DataFrame) -> DataFrame:
    """The latest successful observation of each airport; a tie on time goes to the larger obs_id.

    ``max_by`` combines partial results per task, so a busy airport costs one
    partial row per task, not a hot partition.
    """
    value = F.struct(*[F.col(c) for c in OBSERVATION_FIELDS])
    order = F.struct(F.col("observed_at"), F.col("obs_id"))
    return (
        snapshots.where(F.col("success") & F.col("observed_at").isNotNull())
        .groupBy("airport")
        .agg(F.max_by(value, order).alias("_o"))
        .select("airport", *[F.col(f"_o.{c}").alias(c) for c in OBSERVATION_FIELDS])
    )


def departure_instant(flights: DataFrame) -> DataFrame:
    """flight_date at 00:00 UTC plus the DepTime hours and minutes, as a timestamp; null if either is null."""
    t = F.col("DepTime").cast("long")
    seconds = (
        F.unix_date("flight_date").cast("long") * F.lit(86400)
        + (t / F.lit(100)).cast("long") * F.lit(3600)
        + (t % F.lit(100)) * F.lit(60)
    )
    return flights.withColumn("dep_ts", F.timestamp_seconds(seconds))


def _utc_day(ts: str):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("long")


def flight_weather_asof(flights: DataFrame, snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each flight with the latest successful observation at its origin not after its departure.

    ``flights`` needs flight_id, Origin and dep_ts; ``snapshots`` the parsed
    observations. A tie on observed_at goes to the larger obs_id. Flights
    with no such observation get nulls. ``keep`` names columns of the flights that
    the result has too, so that it needs no join with them.
    """
    obs = snapshots.where(F.col("success") & F.col("observed_at").isNotNull()).select(
        F.col("airport"),
        F.col("observed_at").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("flight_id"),
        F.struct("obs_id", "observed_at", "wx_risk_score_runtime").alias("_obs"),
    )
    keyed = F.col("Origin").isNotNull() & F.col("dep_ts").isNotNull()
    fl = flights.select(
        F.col("Origin").alias("airport"),
        F.col("dep_ts").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.col("flight_id"),
        F.lit(None).cast("struct<obs_id:bigint,observed_at:timestamp,wx_risk_score_runtime:double>").alias("_obs"),
        keyed.alias("_keyed"),
        *keep,
    )
    stream = obs.withColumn("_keyed", F.lit(True)).unionByName(fl, allowMissingColumns=True)
    # Flights that cannot match get a day of their own, so they never pile up in one task.
    stream = stream.withColumn(
        "_day", F.when(F.col("_keyed"), _utc_day("_ts")).otherwise(-F.col("flight_id") - F.lit(1))
    )
    order = [F.col("_ts").asc(), F.col("_kind").asc(), F.col("_obs.obs_id").asc_nulls_last()]
    upto = Window.partitionBy("airport", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = stream.withColumn("_same_day", F.last("_obs", ignorenulls=True).over(upto)).where(F.col("_kind") == 1)

    last_of_day = (
        obs.withColumn("_day", _utc_day("_ts"))
        .groupBy("airport", "_day")
        .agg(F.max_by("_obs", F.struct(F.col("_obs.observed_at"), F.col("_obs.obs_id"))).alias("_last"))
    )
    earlier = Window.partitionBy("airport").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # Every day that has flights needs the latest observation before it, including days without observations.
    flight_days = stream.where((F.col("_kind") == 1) & F.col("_keyed")).select("airport", "_day").distinct()
    days = (
        flight_days.join(last_of_day, ["airport", "_day"], "full")
        .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
        .select("airport", "_day", "_before")
    )
    joined = merged.join(days, ["airport", "_day"], "left")
    best = F.when(F.col("_keyed"), F.coalesce(F.col("_same_day"), F.col("_before")))
    return joined.select(
        "flight_id",
        best["obs_id"].alias("obs_id"),
        best["observed_at"].alias("observed_at"),
        best["wx_risk_score_runtime"].alias("wx_risk_score_runtime"),
        *keep,
    )


def hourly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per airport and hour of observed_at: observations, failures and High alerts."""
    return (
        alerts.where(F.col("observed_at").isNotNull())
        .groupBy("airport", F.window("observed_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count_if(~F.col("success")).alias("n_failed"),
            F.count_if(F.col("level") == "High").alias("n_high"),
        )
    )
