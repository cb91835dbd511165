"""Report jobs behind the dashboard: rankings, headline numbers, distributions and filters.

Each job derives only the features its report needs from the current
flights, so Catalyst prunes every other column from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs import tables
from tarmac.jobs import weather as weather_jobs
from tarmac.jobs.features import congestion_inputs, labelled_congestion
from tarmac.jobs.monitoring import evaluable_log
from tarmac.operators import drift
from tarmac.operators import features as fx
from tarmac.operators import reports
from tarmac.operators.labels import with_disruption_label
from tarmac.operators.weather import departure_instant, flight_weather_asof
from tarmac.plans import features as plan
from tarmac.plans.reports import as_rows, dashboard_tables, insights_table, monitoring_long, monitoring_tables
from tarmac.plans.reports import operational_insights as insight_tables
from tarmac.session import scratch_path


def _labelled(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Prepared current flights with the disruption label."""
    source = tables.stored_prepared if stored else tables.prepared
    return with_disruption_label(source(spark, data_dir))


def weather_scored(spark: SparkSession, data_dir: str, traffic: bool = False) -> DataFrame:
    """Labelled flights with the weather history score (and the hourly traffic, when asked)."""
    base = tables.stored_prepared(spark, data_dir)
    names = ("routes", "season", "traffic") if traffic else ("routes", "season")
    stats = plan.group_statistics(base, names=names)
    f = fx.with_route_statistics(with_disruption_label(base), stats["routes"], checked=True)
    f = fx.with_weather_history(fx.with_seasonality(f, rates=stats["season"]))
    return fx.with_hourly_traffic(f, stats) if traffic else f


def delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines ranked by percent of flights more than 15 minutes late."""
    return reports.delays_by_airline(tables.current(spark, data_dir))


def delays_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay ranking keyed by carrier code."""
    return reports.delays_by_carrier(tables.current(spark, data_dir))


def top_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five worst airlines of the delay ranking."""
    return reports.top_insights(reports.delays_by_airline(tables.current(spark, data_dir)))


def delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean delay, percent late and percent HIGH disruption over all current flights."""
    return reports.delay_kpis(with_disruption_label(tables.current(spark, data_dir)))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each class of both labels."""
    return reports.label_distribution(labelled_congestion(spark, data_dir))


def monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per calendar month."""
    return reports.monthly_delay(tables.prepared(spark, data_dir))


def route_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes ranked by the number and share of HIGH disruption flights."""
    return reports.route_high_risk(_labelled(spark, data_dir))


def hour_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure hours ranked by the number and share of HIGH disruption flights."""
    return reports.hour_high_risk(_labelled(spark, data_dir))


def hourly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent HIGH disruption for every departure hour."""
    return reports.hourly_risk_profile(_labelled(spark, data_dir))


def weather_high_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of flights whose weather risk score exceeds 0.6."""
    return reports.weather_high_share(weather_scored(spark, data_dir))


def operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean taxi-out, busiest departure hour and mean airport congestion score."""
    return reports.operations_summary(fx.with_hourly_traffic(tables.prepared(spark, data_dir)))


def airport_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and day: flights, cancellations, mean delay, percent late and percent HIGH."""
    return reports.airport_daily_summary(_labelled(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the six congestion columns."""
    return reports.describe_numeric(_congestion(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_numeric with sketched quartiles for very large inputs."""
    return reports.describe_numeric(_congestion(spark, data_dir), approximate=True)


def _congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six congestion columns, stored because moments and quartiles read them in turn."""
    return plan.stored(congestion_inputs(spark, data_dir).select(*reports.CONGESTION_COLUMNS), "congestion-columns")


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the weather risk score and the airport congestion score."""
    return reports.feature_histogram(weather_scored(spark, data_dir, traffic=True))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable values of the five dashboard filters."""
    return reports.filter_domains(tables.prepared(spark, data_dir))


def slice_flights(spark: SparkSession, data_dir: str, airline: str | None = "Aurora Skyways",
                  dest_airport: str | None = None, dep_slot: str | None = None, month: int | None = 7,
                  day_of_week: int | None = None) -> DataFrame:
    """Flights of one dashboard slice; by default airline 'Aurora Skyways' in July."""
    sliced = reports.slice_flights(tables.prepared(spark, data_dir), airline, dest_airport, dep_slot, month, day_of_week)
    return sliced.select("flight_id", "Airline", "Dest_Airport", "DepSlot", "Month", "DayOfWeek")


def flight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable caption for every flight, for picking it in the dashboard."""
    return reports.flight_lookup(tables.prepared(spark, data_dir))


def top_airlines_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with the highest mean delay."""
    return reports.top_airlines_by_delay(tables.current(spark, data_dir))


def top_risky_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten destination airports with the highest percent HIGH disruption."""
    return reports.top_risky_destinations(with_disruption_label(tables.current(spark, data_dir)))


def top_airlines_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with the most flights."""
    return reports.top_airlines_by_volume(tables.current(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, column: str = "Dest") -> DataFrame:
    """The ten most frequent values of a categorical column (destination by default)."""
    return reports.top_categories(tables.current(spark, data_dir), column)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred current flights with the smallest ids."""
    return reports.feature_preview(_labelled(spark, data_dir))


def weather_delay_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable sample of 500 flights for the weather-versus-delay scatter view."""
    return reports.weather_delay_sample(weather_scored(spark, data_dir), seed=seed)


def operational_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline ranking, risky routes, risky hours and weather share as one long table."""
    return insights_table(insight_tables(weather_scored(spark, data_dir)))


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monitoring run: drift of months 2-12 against month 1, log performance and insights.

    Every table of the run is stored; the result is their long form.
    """
    flights = weather_scored(spark, data_dir)
    flights = plan.stored(flights, "monitoring-flights")
    out = scratch_path(spark, "monitoring-report")
    tables_ = monitoring_tables(drift.month_split(flights), evaluable_log(spark, data_dir), flights)
    for name, df in tables_.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in tables_}
    return monitoring_long(stored)


def dashboard_refresh(spark: SparkSession, data_dir: str, airline: str | None = "Aurora Skyways",
                      dest_airport: str | None = None, dep_slot: str | None = None, month: int | None = 7,
                      day_of_week: int | None = None) -> DataFrame:
    """Recompute and store every dashboard table for one slice; returns all their rows as (report, row JSON).

    The feature table is built once over all flights (statistics are not
    recomputed on the slice), then sliced by the dashboard filters.
    """
    enriched = plan.enriched_flights(tables.current(spark, data_dir))
    sliced = plan.stored(
        reports.slice_flights(enriched, airline, dest_airport, dep_slot, month, day_of_week), "dashboard-slice"
    )
    snaps = weather_jobs.snapshots(spark, data_dir)
    alerts = weather_jobs.weather_alerts(spark, data_dir)
    out = scratch_path(spark, "dashboard")
    tables_ = dashboard_tables(sliced, snaps, alerts)
    for name, df in tables_.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return as_rows({name: spark.read.parquet(f"{out}/{name}") for name in tables_})


def late_inbound_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay inherited through aircraft rotations, per origin."""
    return reports.late_inbound_impact(fx.with_rotation(_labelled(spark, data_dir)))


def congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each airport saturates: congestion score and labels per departure hour."""
    return reports.congestion_by_hour(labelled_congestion(spark, data_dir))


def weather_at_departure_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes by the weather level observed at the origin before departure."""
    read = ("Origin", "ArrDelay", "disruption_risk")
    flights = departure_instant(_labelled(spark, data_dir)).select("flight_id", "dep_ts", *read)
    # The merge reads flights and observations twice each.
    flights = plan.stored(flights, "departures")
    snapshots = plan.stored(weather_jobs.snapshots(spark, data_dir), "weather-snapshots")
    return reports.weather_at_departure_outcomes(flight_weather_asof(flights, snapshots, keep=read))


def carrier_monthly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's punctuality month by month."""
    return reports.carrier_monthly_delays(_labelled(spark, data_dir))
