"""Jobs over the flight feed: current versions, validation and every per-flight feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import tables
from tarmac.operators import features as fx
from tarmac.operators import chains, labels
from tarmac.operators import reports
from tarmac.operators.joins import attach, bounded, released
from tarmac.plans import features as plan
from tarmac.session import scratch_path
from tarmac.sources import flights as src


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every flight, stored as the current-flights table and read back."""
    out = scratch_path(spark, "current-flights")
    src.write_current_flights(tables.current(spark, data_dir), out)
    return spark.read.schema(src.FLIGHT_SCHEMA).parquet(out)


def validate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined current flights with their reasons; accepted flights are stored beside them."""
    quarantined, accepted = src.validate_flights(tables.current(spark, data_dir))
    out = scratch_path(spark, "validation")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantine").select("flight_id", "reasons")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and null cells (NaN included) of the stored flight records."""
    return reports.table_profile(tables.flight_records(spark, data_dir))


def calendar_clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight date, month, weekend flag, departure and arrival hours, peak flag and time slot of each current flight."""
    return tables.prepared(spark, data_dir).select(
        "flight_id", "flight_date", "Month", "IsWeekend", "DepHour", "ArrHour", "IsPeakHour", "DepSlot"
    )


def _base_and_stats(spark: SparkSession, data_dir: str, *names: str):
    """Stored prepared flights and the named group statistics computed from them."""
    base = tables.stored_prepared(spark, data_dir)
    return base, plan.group_statistics(base, names=names)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per origin, date and hour, arrivals per route and arrival hour, airspace-delay share and airport congestion score."""
    base, stats = _base_and_stats(spark, data_dir, "traffic")
    return fx.with_hourly_traffic(base, stats).select(
        "flight_id",
        "flights_origin_hour",
        "origin_hourly_density",
        "dest_hourly_density",
        "nas_delay_flag",
        "system_congestion_score",
        "airport_congestion_score",
    )


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, delay mean and deviation, cancellation and weather-delay rates, history flag, taxi-in quartile."""
    return fx.route_statistics(tables.prepared(spark, data_dir))


def taxi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi-out above the origin's 10th percentile and taxi-out excess over its 25th percentile, per flight."""
    return fx.with_taxi_features(tables.prepared(spark, data_dir)).select(
        "flight_id", "additional_taxiout", "taxiout_excess"
    )


def aircraft_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the aircraft's previous arrival at this origin, with short-turnaround and late-inbound flags."""
    return fx.with_rotation(tables.prepared(spark, data_dir)).select(
        "flight_id", "turnaround_prev", "short_turnaround_flag", "late_inbound_flag"
    )


def delay_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier delay rate, imputed route delay and cancel rates, and the weighted delay risk index, per flight."""
    base, stats = _base_and_stats(spark, data_dir, "routes", "carrier")
    f = fx.with_route_statistics(base, stats["routes"], checked=True)
    f = fx.with_carrier_rate(f, rates=stats["carrier"])
    f = fx.with_delay_risk_index(f)
    return f.select("flight_id", "carrier_delay_rate", "route_mean_delay", "route_cancel_rate", "DelayRiskIndex")


def weather_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather share of the flight's delay, route and seasonal weather rates, history flag and weather risk score."""
    base, stats = _base_and_stats(spark, data_dir, "routes", "season")
    f = fx.with_route_statistics(base, stats["routes"], checked=True)
    f = fx.with_weather_history(fx.with_seasonality(f, rates=stats["season"]))
    return f.select(
        "flight_id", "wx_delay_share", "wx_has_history", "wx_route_delay_rate", "wx_seasonality", "wx_risk_score"
    )


def congestion_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared flights with the congestion score and everything it is built from."""
    base, stats = _base_and_stats(spark, data_dir, "taxi", "traffic", "routes")
    f = fx.with_taxi_features(base, quantiles=stats["taxi"])
    f = fx.with_hourly_traffic(f, stats)
    f = fx.with_route_statistics(f, stats["routes"], checked=True)
    return fx.with_congestion_score(fx.with_taxiin_excess(f))


def labelled_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion score and both labels of each flight, with its origin and departure hour."""
    f = labels.with_disruption_label(congestion_inputs(spark, data_dir))
    # The thresholds read the scores several times.
    columns = ("flight_id", "Origin", "DepHour", "Cancelled", "Diverted", "NASDelay", "congestion_score", "disruption_risk")
    f = plan.stored(f.select(*columns), "congestion-scores")
    return labels.with_congestion_label(f)


def congestion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi-in excess and the combined congestion score of each flight."""
    return congestion_inputs(spark, data_dir).select("flight_id", "taxiin_excess", "congestion_score")


def disruption_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH, RISK or NO disruption of each flight from its delay, cancellation and diversion."""
    return labels.with_disruption_label(tables.current(spark, data_dir)).select("flight_id", "disruption_risk")


def congestion_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """PROBABLE, RISK or NO congestion of each flight against its origin's 60th and 85th percentiles."""
    return labelled_congestion(spark, data_dir).select("flight_id", "congestion_risk")


def approx_congestion_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-origin congestion thresholds from a bounded-memory quantile sketch."""
    return labels.congestion_thresholds(congestion_inputs(spark, data_dir), approximate=True)


def congestion_proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion read from airport congestion score and extra taxi-out, for flights without a congestion label."""
    base, stats = _base_and_stats(spark, data_dir, "taxi", "traffic")
    f = fx.with_hourly_traffic(fx.with_taxi_features(base, quantiles=stats["taxi"]), stats)
    return f.select("flight_id", labels.congestion_proxy().alias("congestion_label"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table of every current flight, stored partitioned by origin and read back."""
    out = scratch_path(spark, "features")
    with released():
        plan.write_features(plan.build_features(tables.delivered(spark, data_dir)), out)
    return plan.read_features(spark, out)


def tail_rotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft: flights, short turnarounds, late-inbound departures and median turnaround."""
    f = fx.with_rotation(tables.prepared(spark, data_dir))
    f = f.select("TailNum", "short_turnaround_flag", "late_inbound_flag", "turnaround_prev")
    return reports.tail_rotation_summary(plan.stored(f, "rotations"))


def carrier_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and carrier: flights, mean delay, percent late and cancellation rate."""
    return reports.carrier_route_delays(tables.prepared(spark, data_dir))


def origin_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: the congestion thresholds, imputation medians and scaling ranges behind its features.

    These are the statistics that make a flight's scores and labels what they
    are, in one row per airport, for auditing a feature build.
    """
    base = plan.only(plan.prepared_flights(tables.current(spark, data_dir)), *plan.JOIN_INPUTS, *plan.SCORE_INPUTS)
    base = plan.stored(base, "prepared-flights")
    joined = plan.stored(plan.only(plan.joined_features(base, plan.group_statistics(base)), *plan.SCORE_INPUTS), "flight-features")
    origin = bounded(plan.origin_statistics(joined))
    scored = fx.with_congestion_score(attach(joined, origin, ["Origin"], checked=True), stats=origin)
    thresholds = labels.congestion_thresholds(scored)
    ranges = [F.col(f"_{k}_{c}").alias(f"{c}_{k}") for c in fx.RELIABILITY_COLUMNS + fx.CONGESTION_SCALED for k in ("min", "max")]
    medians = [F.col(f"_med_{c}").alias(f"{c}_median") for c in fx.RELIABILITY_COLUMNS]
    return thresholds.join(origin.select("Origin", *medians, *ranges), "Origin", "left")


def feature_statistics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All group statistics behind a feature build, stored as one table that later sessions can read."""
    out = scratch_path(spark, "feature-statistics")
    with released():
        plan.feature_statistics(tables.current(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of late flights that one aircraft carried from airport to airport."""
    return chains.delay_chains(tables.prepared(spark, data_dir)).select("first_flight_id", "TailNum", "Origin", "Dest", "n_flights", "total_delay")
