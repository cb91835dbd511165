"""Per-flight features: calendar, traffic, route, taxi, rotation, reliability, weather, congestion.

Every statistic is computed per origin airport, so one airport's table is
exactly what a single-airport analysis would give and many airports run in
one job. Group statistics (per route, airport, carrier, month or hour) are
aggregated with map-side partial aggregation and joined back to the flights
through :func:`tarmac.operators.joins.attach`; the only full shuffle of the
flights is the aircraft-rotation window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import DEFAULT, Settings
from tarmac.functions.calendar import (
    clock_hour,
    day_slot,
    is_peak_hour,
    is_weekend,
    minutes_since_epoch,
    parse_date,
)
from tarmac.functions.columns import clip, flag, minmax_scale
from tarmac.operators.joins import attach, bounded_all

ROUTE = ("Origin", "Dest")

# Model inputs, in the order the feature table stores them.
NUMERIC_FEATURES = (
    "DepHour",
    "ArrHour",
    "Month",
    "DayOfWeek",
    "IsWeekend",
    "IsPeakHour",
    "Distance",
    "flights_origin_hour",
    "airport_congestion_score",
    "route_mean_delay",
    "route_delay_std",
    "additional_taxiout",
    "turnaround_prev",
    "late_inbound_flag",
    "short_turnaround_flag",
    "carrier_delay_rate",
    "route_cancel_rate",
    "DelayRiskIndex",
    "wx_delay_share",
    "wx_has_history",
    "wx_route_delay_rate",
    "wx_seasonality",
    "wx_risk_score",
    "taxiout_excess",
    "taxiin_excess",
    "origin_hourly_density",
    "dest_hourly_density",
    "nas_delay_flag",
    "system_congestion_score",
    "congestion_score",
)
CATEGORICAL_FEATURES = ("Origin", "Dest", "Org_Airport", "Dest_Airport", "UniqueCarrier", "Airline", "DepSlot")
LABELS = ("congestion_risk", "disruption_risk")
FEATURE_TABLE_COLUMNS = ("flight_id", *LABELS, "ArrDelay", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

INT_FEATURES = {
    "DepHour",
    "ArrHour",
    "Month",
    "DayOfWeek",
    "IsWeekend",
    "IsPeakHour",
    "late_inbound_flag",
    "short_turnaround_flag",
    "wx_has_history",
    "nas_delay_flag",
}

# What features are when the feed lacks the column they come from altogether.
FEATURES_WITHOUT_COLUMN = {
    "TaxiOut": {"additional_taxiout": 0.0, "taxiout_excess": 0.0},
    "TaxiIn": {"taxiin_excess": 0.0},
    "ArrTime": {"dest_hourly_density": 0.0},
    "NASDelay": {"nas_delay_flag": 0, "system_congestion_score": 0.0},
    "Cancelled": {"route_cancel_rate": 0.0},
    "WeatherDelay": {
        "wx_delay_share": 0.0, "wx_has_history": 0, "wx_route_delay_rate": 0.0, "wx_seasonality": 0.5, "wx_risk_score": 0.3,
    },
}


def absent_columns(flights: DataFrame) -> list[str]:
    """Optional feed columns that a table doesn't have; one that is there but null throughout isn't absent."""
    return [c for c in FEATURES_WITHOUT_COLUMN if c not in flights.columns]


def with_fixed_features(flights: DataFrame, absent: Sequence[str]) -> DataFrame:
    """Features of absent columns set to their fixed values on every flight, as far as the table has them."""
    fixed = {name: value for c in absent for name, value in FEATURES_WITHOUT_COLUMN[c].items() if name in flights.columns}
    return flights.withColumns({name: F.lit(value) for name, value in fixed.items()}) if fixed else flights


def _all_not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# --------------------------------------------------------------------------- scope


def filter_origin(flights: DataFrame, origins=None) -> DataFrame:
    """Departures from the given airports; ``None`` keeps every airport.

    Every statistic is already computed per origin, so filtering before or
    after the feature plan gives the same rows for the kept airports; filtering
    first only saves work, and the predicate reaches the Parquet scan.
    """
    if origins is None:
        return flights
    if isinstance(origins, str):
        origins = [origins]
    return flights.where(F.col("Origin").isin(list(origins)))


# --------------------------------------------------------------------------- calendar


def with_calendar(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """flight_date, Month, IsWeekend, DepHour, ArrHour, IsPeakHour and DepSlot.

    The weekday comes from the feed's own DayOfWeek, not from the date.
    """
    return (
        flights.withColumn("flight_date", parse_date("Date", settings.date_formats))
        .withColumn("Month", F.month("flight_date").cast("int"))
        .withColumn("IsWeekend", is_weekend("DayOfWeek"))
        .withColumn("DepHour", clock_hour("DepTime"))
        .withColumn("ArrHour", clock_hour("ArrTime"))
        .withColumn("IsPeakHour", is_peak_hour("DepHour"))
        .withColumn("DepSlot", day_slot("DepHour"))
    )


# --------------------------------------------------------------------------- hourly traffic


def origin_hour_traffic(flights: DataFrame) -> DataFrame:
    """Per (Origin, flight_date, DepHour): departures with a flight number and the share with airspace delay."""
    return (
        flights.where(_all_not_null("Origin", "flight_date", "DepHour"))
        .groupBy("Origin", "flight_date", "DepHour")
        .agg(
            F.count("FlightNum").cast("double").alias("flights_origin_hour"),
            F.avg(flag(F.col("NASDelay") > 0).cast("double")).alias("system_congestion_score"),
        )
    )


def dest_hour_traffic(flights: DataFrame) -> DataFrame:
    """Per (Origin, Dest, flight_date, ArrHour): arrivals with a flight number."""
    return (
        flights.where(_all_not_null("Origin", "Dest", "flight_date", "ArrHour"))
        .groupBy("Origin", "Dest", "flight_date", "ArrHour")
        .agg(F.count("FlightNum").cast("double").alias("dest_hourly_density"))
    )


def hour_extremes(hours: DataFrame) -> DataFrame:
    """Per origin: smallest and largest hourly departure count, taken from the hourly table itself."""
    return hours.groupBy("Origin").agg(
        F.min("flights_origin_hour").alias("_foh_min"), F.max("flights_origin_hour").alias("_foh_max")
    )


def traffic_statistics(flights: DataFrame) -> dict[str, DataFrame]:
    hours = origin_hour_traffic(flights)
    return {"hours": hours, "dest_hours": dest_hour_traffic(flights), "hour_extremes": hour_extremes(hours)}


def with_hourly_traffic(flights: DataFrame, stats: dict[str, DataFrame] | None = None) -> DataFrame:
    """Hourly departure and arrival counts, airspace-delay share, and the airport congestion score.

    The congestion score scales the departure count between the origin's
    smallest and largest hourly count. Those extremes are taken from the
    hourly table, whose values are exactly the flights' values.
    """
    checked = stats is not None
    stats = stats if checked else bounded_all(traffic_statistics(flights))
    out = attach(flights, stats["hours"], ["Origin", "flight_date", "DepHour"], checked=True)
    out = attach(out, stats["dest_hours"], ["Origin", "Dest", "flight_date", "ArrHour"], checked=True)
    out = attach(out, stats["hour_extremes"], ["Origin"], checked=True)
    return (
        out.withColumn("origin_hourly_density", F.col("flights_origin_hour"))
        .withColumn("nas_delay_flag", flag(F.col("NASDelay") > 0))
        .withColumn("system_congestion_score", F.coalesce("system_congestion_score", F.lit(0.0)))
        .withColumn("airport_congestion_score", minmax_scale("flights_origin_hour", "_foh_min", "_foh_max"))
        .drop("_foh_min", "_foh_max")
    )


# --------------------------------------------------------------------------- routes


def route_statistics(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per (Origin, Dest): delay mean and deviation, cancel and weather rates, taxi-in quartile."""
    t = settings.thresholds
    return (
        flights.where(_all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg("ArrDelay").alias("route_mean_delay"),
            F.stddev_samp("ArrDelay").alias("route_delay_std"),
            F.avg(F.col("Cancelled").cast("double")).alias("route_cancel_rate"),
            F.avg(flag(F.col("WeatherDelay") > 0).cast("double")).alias("wx_route_delay_rate"),
            F.percentile("TaxiIn", F.lit(t.taxiin_excess_quantile)).alias("taxiin_p25"),
        )
        .withColumn("wx_has_history", flag(F.col("wx_route_delay_rate") > t.weather_history_rate))
        .select(
            *ROUTE,
            "n_flights",
            "route_mean_delay",
            "route_delay_std",
            "route_cancel_rate",
            "wx_route_delay_rate",
            "wx_has_history",
            "taxiin_p25",
        )
    )


def with_route_statistics(flights: DataFrame, routes: DataFrame, checked: bool = False) -> DataFrame:
    """Attach the route's statistics to each flight (null for a flight without a full route)."""
    return attach(flights, routes, list(ROUTE), checked=checked).drop("n_flights")


# --------------------------------------------------------------------------- taxi


def origin_taxi_quantiles(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    t = settings.thresholds
    levels = F.array(F.lit(t.taxiout_baseline_quantile), F.lit(t.taxiout_excess_quantile))
    # Equal times are counted first, which leaves the quantiles few rows to read.
    q = F.percentile("TaxiOut", levels, F.col("_n"))
    return (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin", "TaxiOut")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("Origin")
        .agg(q.alias("_q"))
        .select("Origin", F.col("_q")[0].alias("taxiout_p10"), F.col("_q")[1].alias("taxiout_p25"))
    )


def with_taxi_features(flights: DataFrame, settings: Settings = DEFAULT, quantiles: DataFrame | None = None) -> DataFrame:
    """additional_taxiout = TaxiOut - origin p10 (null gives 0); taxiout_excess = TaxiOut - p25 floored at 0."""
    checked = quantiles is not None
    stats = quantiles if checked else origin_taxi_quantiles(flights, settings)
    out = attach(flights, stats, ["Origin"], checked=checked)
    return (
        out.withColumn("additional_taxiout", F.coalesce(F.col("TaxiOut") - F.col("taxiout_p10"), F.lit(0.0)))
        .withColumn("taxiout_excess", clip(F.col("TaxiOut") - F.col("taxiout_p25"), lo=0.0))
        .drop("taxiout_p10", "taxiout_p25")
    )


# --------------------------------------------------------------------------- aircraft rotation

_NULL_DATE_BUCKET = 999999
#: Most flights of one aircraft from one origin that a single task puts in order.
MAX_ROTATION_GROUP = 200_000


def with_rotation(flights: DataFrame, settings: Settings = DEFAULT, max_group: int = MAX_ROTATION_GROUP) -> DataFrame:
    """Turnaround since the aircraft's previous arrival at this origin, and the rotation flags.

    Flights of one (Origin, TailNum) are ordered by flight_date, DepTime and
    flight_id, nulls last. If an aircraft has more than ``max_group`` flights from
    one origin, the ordering window is split by calendar month, so that these spread
    over many tasks; the first flight of each month then takes its predecessor from
    a small per-month table of last flights, which keeps the result exact.
    """
    t = settings.thresholds
    keyed = F.col("Origin").isNotNull() & F.col("TailNum").isNotNull()
    largest = flights.where(keyed).groupBy("Origin", "TailNum").count().agg(F.max("count")).first()[0]
    split = (largest or 0) > max_group
    month_bucket = F.coalesce(
        (F.year("flight_date") * 100 + F.month("flight_date")).cast("long"), F.lit(_NULL_DATE_BUCKET).cast("long")
    )
    # Flights without a tail or origin get a bucket of their own, so they never form one large group.
    rows = flights.withColumn(
        "_bucket", F.when(keyed, month_bucket if split else F.lit(0)).otherwise(-F.col("flight_id") - F.lit(1))
    )
    order = [F.col("flight_date").asc_nulls_last(), F.col("DepTime").asc_nulls_last(), F.col("flight_id").asc()]
    w = Window.partitionBy("Origin", "TailNum", "_bucket").orderBy(*order)
    prev_cols = F.struct(
        F.col("flight_date").alias("date"), F.col("ArrTime").alias("arr"), F.col("ArrDelay").alias("delay")
    )
    prev = F.lag(prev_cols).over(w)
    if split:
        rows = rows.withColumn("_prev", prev).withColumn("_rank", F.row_number().over(w))
        sort_key = F.struct(
            F.col("flight_date").isNull(), F.col("flight_date"), F.col("DepTime").isNull(), F.col("DepTime"), F.col("flight_id")
        )
        last_of_month = (
            flights.where(keyed)
            .withColumn("_bucket", month_bucket)
            .groupBy("Origin", "TailNum", "_bucket")
            .agg(F.max_by(prev_cols, sort_key).alias("_last"))
        )
        before = Window.partitionBy("Origin", "TailNum").orderBy("_bucket")
        carried = last_of_month.select(
            "Origin", "TailNum", "_bucket", F.lag("_last").over(before).alias("_carried")
        )
        rows = rows.join(carried, ["Origin", "TailNum", "_bucket"], "left")
        prev = F.when(F.col("_rank") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    rows = rows.withColumn("_p", prev).withColumn("_p", F.when(keyed, F.col("_p")))

    dep_instant = minutes_since_epoch("flight_date", "DepTime")
    arr_instant = minutes_since_epoch(F.col("_p.date"), F.col("_p.arr"))
    return (
        rows.withColumn("turnaround_prev", (dep_instant - arr_instant).cast("double"))
        .withColumn("short_turnaround_flag", flag(F.col("turnaround_prev") < t.short_turnaround_minutes))
        .withColumn("late_inbound_flag", flag(F.col("_p.delay") > t.late_inbound_minutes))
        .drop("_bucket", "_prev", "_rank", "_carried", "_p")
    )


# --------------------------------------------------------------------------- reliability


def carrier_delay_rates(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    t = settings.thresholds
    return (
        flights.where(_all_not_null("Origin", "UniqueCarrier"))
        .groupBy("Origin", "UniqueCarrier")
        .agg(F.avg(flag(F.col("ArrDelay") > t.delayed_minutes).cast("double")).alias("carrier_delay_rate"))
    )


def with_carrier_rate(flights: DataFrame, settings: Settings = DEFAULT, rates: DataFrame | None = None) -> DataFrame:
    checked = rates is not None
    stats = rates if checked else carrier_delay_rates(flights, settings)
    return attach(flights, stats, ["Origin", "UniqueCarrier"], checked=checked)


def origin_medians_and_ranges(flights: DataFrame, median_cols=(), range_cols=()) -> DataFrame:
    """Per origin: flight-weighted medians of some columns and min/max of others, in one pass."""
    aggs = [F.median(c).alias(f"_med_{c}") for c in median_cols]
    for c in range_cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    return flights.where(F.col("Origin").isNotNull()).groupBy("Origin").agg(*aggs)


RELIABILITY_COLUMNS = ("route_mean_delay", "carrier_delay_rate", "route_cancel_rate")


def with_delay_risk_index(flights: DataFrame, settings: Settings = DEFAULT, stats: DataFrame | None = None) -> DataFrame:
    """Impute the three reliability rates with the origin's median, then weigh their scaled values.

    Needs route_mean_delay, route_cancel_rate and carrier_delay_rate. A
    median lies between the minimum and maximum, so imputing moves neither
    and one per-origin pass gives both.
    """
    w = settings.weights
    own_stats = stats is None
    if own_stats:
        stats = origin_medians_and_ranges(flights, RELIABILITY_COLUMNS, RELIABILITY_COLUMNS)
        flights = attach(flights, stats, ["Origin"])
    # Otherwise the caller has already attached the per-origin statistics.
    for c in RELIABILITY_COLUMNS:
        flights = flights.withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}")))

    def s(c):
        return minmax_scale(c, f"_min_{c}", f"_max_{c}")

    dri = s("route_mean_delay") * w.dri_route_delay + s("carrier_delay_rate") * w.dri_carrier + s("route_cancel_rate") * w.dri_cancel
    flights = flights.withColumn("DelayRiskIndex", dri)
    if own_stats:
        flights = flights.drop(*[c for c in flights.columns if c.startswith(("_med_", "_min_", "_max_"))])
    return flights


# --------------------------------------------------------------------------- weather history


def month_weather_rates(flights: DataFrame) -> DataFrame:
    return (
        flights.where(_all_not_null("Origin", "Month"))
        .groupBy("Origin", "Month")
        .agg(F.avg(flag(F.col("WeatherDelay") > 0).cast("double")).alias("wx_seasonality"))
    )


def with_seasonality(flights: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    checked = rates is not None
    stats = rates if checked else month_weather_rates(flights)
    out = attach(flights, stats, ["Origin", "Month"], checked=checked)
    return out.withColumn("wx_seasonality", F.coalesce("wx_seasonality", F.lit(0.0)))


def with_weather_history(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weather share of the flight's own delay and the weather risk score.

    Needs wx_route_delay_rate and wx_has_history from the route statistics
    and wx_seasonality.
    """
    w = settings.weights
    delay = F.col("ArrDelay")
    share = F.when(delay > 0, clip(F.coalesce(F.col("WeatherDelay"), F.lit(0.0)) / (delay + F.lit(1e-6)), 0.0, 1.0))
    out = (
        flights.withColumn("wx_delay_share", F.coalesce(share, F.lit(0.0)))
        .withColumn("wx_route_delay_rate", F.coalesce("wx_route_delay_rate", F.lit(0.0)))
        .withColumn("wx_has_history", F.coalesce("wx_has_history", F.lit(0)))
    )
    score = (
        F.lit(w.wx_share) * F.col("wx_delay_share")
        + F.lit(w.wx_route) * F.col("wx_route_delay_rate")
        + F.lit(w.wx_season) * F.col("wx_seasonality")
    )
    return out.withColumn("wx_risk_score", clip(score, 0.0, 1.0))


# --------------------------------------------------------------------------- congestion

CONGESTION_SCALED = ("taxiout_excess", "taxiin_excess", "origin_hourly_density", "dest_hourly_density")


def with_taxiin_excess(flights: DataFrame) -> DataFrame:
    """TaxiIn above the route's taxi-in quartile, floored at 0; needs taxiin_p25."""
    return flights.withColumn("taxiin_excess", clip(F.col("TaxiIn") - F.col("taxiin_p25"), lo=0.0))


def with_congestion_score(flights: DataFrame, settings: Settings = DEFAULT, stats: DataFrame | None = None) -> DataFrame:
    """Weighted sum of four origin-scaled congestion terms and the airspace score, clipped to [0, 1]."""
    w = settings.weights
    own_stats = stats is None
    if own_stats:
        stats = origin_medians_and_ranges(flights, (), CONGESTION_SCALED)
        flights = attach(flights, stats, ["Origin"])

    def s(c):
        return minmax_scale(c, f"_min_{c}", f"_max_{c}")

    score = (
        F.lit(w.cg_taxiout) * s("taxiout_excess")
        + F.lit(w.cg_taxiin) * s("taxiin_excess")
        + F.lit(w.cg_origin_density) * s("origin_hourly_density")
        + F.lit(w.cg_dest_density) * s("dest_hourly_density")
        + F.lit(w.cg_system) * F.col("system_congestion_score")
    )
    flights = flights.withColumn("congestion_score", clip(score, 0.0, 1.0))
    if own_stats:
        flights = flights.drop(*[c for c in flights.columns if c.startswith(("_min_", "_max_"))])
    return flights
