"""Report tables behind the operations dashboard and the monitoring job.

All reports are aggregates over flight rows. Each is one grouped or global
aggregate, so Spark combines partial results on the map side and shuffles
only one small row per group and task. Rankings end on the group key so that
ties always come out in the same order; top-k reports use ``orderBy().limit()``,
which keeps only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import CONGESTION_PROBABLE, DEFAULT, HIGH, RISK_CONGESTION, Settings
from tarmac.functions.calendar import weekday_name
from tarmac.functions.columns import clean_double, flag, pct, round_half_even
from tarmac.operators.quantiles import exact_quantiles

# --------------------------------------------------------------------------- profile


def table_profile(records: DataFrame) -> DataFrame:
    """Row count, column count and number of null cells (NaN counted as null) of a table."""
    numeric = {f.name for f in records.schema.fields if f.dataType.typeName() in ("double", "float")}
    missing = [
        (F.col(c).isNull() | F.isnan(c)) if c in numeric else F.col(c).isNull() for c in records.columns
    ]
    cells = F.lit(0).cast("long")
    for m in missing:
        cells = cells + flag(m).cast("long")
    return records.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(records.columns)).cast("int").alias("n_columns"),
        F.coalesce(F.sum(cells), F.lit(0).cast("long")).alias("null_cells"),
    )


# --------------------------------------------------------------------------- delay rankings


def delays_by(flights: DataFrame, key: str = "Airline", settings: Settings = DEFAULT) -> DataFrame:
    """Per key: mean delay, percent of all rows more than 15 minutes late, and the number of known delays.

    Both means are rounded to one decimal, half to even; rows are ordered by
    the unrounded percent, descending, then by key.
    """
    t = settings.thresholds
    delay = clean_double("ArrDelay")
    ranked = (
        flights.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.avg(delay).alias("_avg"),
            pct(delay > t.delayed_minutes).alias("_pct"),
            F.count(delay).alias("n_flights"),
        )
        .orderBy(F.col("_pct").desc(), F.col(key).asc())
    )
    return ranked.select(
        key,
        round_half_even("_avg", 1).alias("avg_arr_delay"),
        round_half_even("_pct", 1).alias("pct_delayed_15"),
        "n_flights",
    )


def delays_by_airline(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return delays_by(flights, "Airline", settings)


def delays_by_carrier(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return delays_by(flights, "UniqueCarrier", settings)


def top_insights(ranking: DataFrame, n: int = 5) -> DataFrame:
    """The first rows of an already ordered ranking."""
    return ranking.limit(n)


def carrier_route_delays(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (Origin, Dest, UniqueCarrier): flights, mean delay, percent late and cancellation rate."""
    t = settings.thresholds
    delay = clean_double("ArrDelay")
    keys = ("Origin", "Dest", "UniqueCarrier")
    cond = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    return (
        flights.where(cond)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg(delay).alias("avg_arr_delay"),
            pct(delay > t.delayed_minutes).alias("pct_delayed_15"),
            F.avg(F.col("Cancelled").cast("double")).alias("cancel_rate"),
        )
    )


# --------------------------------------------------------------------------- headline numbers


def delay_kpis(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flights, mean delay, percent more than 15 minutes late and percent HIGH disruption; needs disruption_risk."""
    t = settings.thresholds
    delay = clean_double("ArrDelay")
    return flights.agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(delay).alias("avg_arr_delay"),
        pct(delay > t.delayed_minutes).alias("pct_delayed_15"),
        pct(F.col("disruption_risk") == HIGH).alias("pct_high"),
    )


def label_distribution(flights: DataFrame, label_cols: Sequence[str] = ("disruption_risk", "congestion_risk")) -> DataFrame:
    """Count and share of each class of each label column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("class")) for c in label_cols])
    counts = flights.select(F.inline(pairs)).groupBy("label", "class").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("label"))
    return counts.select("label", "class", "n", (F.col("n") / total).alias("share"))


def monthly_delay(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("Month").isNotNull())
        .groupBy("Month")
        .agg(F.avg(clean_double("ArrDelay")).alias("avg_arr_delay"))
    )


def high_risk_by(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: HIGH disruption flights and their share; keys without one are left out."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    grouped = (
        flights.where(cond)
        .groupBy(*keys)
        .agg(F.count_if(F.col("disruption_risk") == HIGH).alias("n"), F.count(F.lit(1)).alias("_all"))
        .where(F.col("n") > 0)
    )
    return grouped.orderBy(F.col("n").desc(), *[F.col(k).asc() for k in keys]).select(
        *keys, F.lit(HIGH).alias("disruption_risk"), "n", (F.col("n") / F.col("_all")).alias("share")
    )


def route_high_risk(flights: DataFrame) -> DataFrame:
    return high_risk_by(flights, ["Origin", "Dest"])


def hour_high_risk(flights: DataFrame) -> DataFrame:
    return high_risk_by(flights, ["DepHour"])


def hourly_risk_profile(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("DepHour").isNotNull())
        .groupBy("DepHour")
        .agg(pct(F.col("disruption_risk") == HIGH).alias("Pct_High_Risk"))
        .orderBy("DepHour")
    )


def weather_high_share(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Percent of flights with wx_risk_score above the weather threshold, to one decimal."""
    t = settings.thresholds
    return flights.agg(round_half_even(pct(F.col("wx_risk_score") > t.weather_score), 1).alias("pct_high_weather"))


def operations_summary(flights: DataFrame) -> DataFrame:
    """Flights, mean taxi-out, busiest departure hour (smallest on a tie) and mean airport congestion score."""
    cols = set(flights.columns)
    taxi = F.avg(clean_double("TaxiOut")) if "TaxiOut" in cols else F.lit(None).cast("double")
    return flights.agg(
        F.count(F.lit(1)).alias("n_flights"),
        taxi.alias("avg_taxi_out"),
        F.mode("DepHour", deterministic=True).cast("int").alias("busiest_dep_hour"),
        F.avg("airport_congestion_score").alias("avg_airport_congestion_score"),
    )


def airport_daily_summary(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    t = settings.thresholds
    delay = clean_double("ArrDelay")
    return (
        flights.where(F.col("Origin").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy("Origin", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.count_if(F.col("Cancelled") == 1).alias("n_cancelled"),
            F.avg(delay).alias("avg_arr_delay"),
            pct(delay > t.delayed_minutes).alias("pct_delayed_15"),
            pct(F.col("disruption_risk") == HIGH).alias("pct_high"),
        )
    )


def tail_rotation_summary(flights: DataFrame) -> DataFrame:
    """Per aircraft over all its origins: flights, short turnarounds, late inbounds, median turnaround.

    Counts combine map-side; the median goes through :func:`exact_quantiles`, so
    an aircraft with very many distinct turnarounds never sits in one task's memory.
    """
    tails = flights.where(F.col("TailNum").isNotNull())
    counts = tails.groupBy("TailNum").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum(F.col("short_turnaround_flag").cast("long")).alias("n_short"),
        F.sum(F.col("late_inbound_flag").cast("long")).alias("n_late_inbound"),
    )
    medians = exact_quantiles(tails, ["TailNum"], "turnaround_prev", (0.5,)).select(
        "TailNum", F.col("q")[0].alias("median_turnaround")
    )
    return counts.join(medians, "TailNum", "left")


# --------------------------------------------------------------------------- distributions

CONGESTION_COLUMNS = (
    "taxiout_excess",
    "taxiin_excess",
    "origin_hourly_density",
    "dest_hourly_density",
    "system_congestion_score",
    "congestion_score",
)


def describe_numeric(flights: DataFrame, columns: Sequence[str] = CONGESTION_COLUMNS, approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column, one row per column.

    Moments and extremes come from one global aggregate over all columns.
    Exact quartiles interpolate between ranks and are found in bounded memory
    (:mod:`tarmac.operators.quantiles`); approximate ones come from a
    fixed-size sketch per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if approximate:
            aggs.append(F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q{i}"))
    wide = flights.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                (F.col(f"q{i}").cast("array<double>") if approximate else F.lit(None).cast("array<double>")).alias("_q"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    moments = wide.select(F.inline(rows))
    if not approximate:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns])
        long = flights.select(F.inline(pairs))
        quartiles = exact_quantiles(long, ["feature"], "x", (0.25, 0.5, 0.75)).select("feature", F.col("q").alias("_eq"))
        # One row per column name of a fixed list.
        moments = moments.join(F.broadcast(quartiles), "feature", "left").withColumn("_q", F.col("_eq")).drop("_eq")
    return moments.select(
        "feature",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


HISTOGRAM_COLUMNS = ("wx_risk_score", "airport_congestion_score")


def feature_histogram(flights: DataFrame, columns: Sequence[str] = HISTOGRAM_COLUMNS, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max of each column; the maximum falls in the last bin.

    A constant column puts every value in bin 1. Only bins with values are returned.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns])
    long = flights.select(F.inline(pairs)).where(F.col("x").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col("x") - F.col("_lo"), width)).cast("int") + 1
    binned = (
        # One row per column name of a fixed list, so its size is known in advance.
        long.join(F.broadcast(ranges), "feature")
        .withColumn("_w", width)
        .withColumn(
            "bin",
            F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))),
        )
    )
    return (
        binned.groupBy("feature", "bin", "_lo", "_w")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "feature",
            "bin",
            (F.col("_lo") + (F.col("bin") - 1).cast("double") * F.col("_w")).alias("bin_start"),
            "n",
        )
    )


# --------------------------------------------------------------------------- dashboard filters

FILTER_DIMENSIONS = ("Airline", "Dest_Airport", "DepSlot", "Month", "DayOfWeek")


def filter_domains(flights: DataFrame) -> DataFrame:
    """Selectable values of the dashboard filters, as text, with a numeric sort key for Month and weekday."""
    entries = F.array(
        F.struct(F.lit("Airline").alias("dimension"), F.col("Airline").alias("value"), F.lit(None).cast("int").alias("sort_key")),
        F.struct(F.lit("Dest_Airport").alias("dimension"), F.col("Dest_Airport").alias("value"), F.lit(None).cast("int").alias("sort_key")),
        F.struct(F.lit("DepSlot").alias("dimension"), F.col("DepSlot").alias("value"), F.lit(None).cast("int").alias("sort_key")),
        F.struct(F.lit("Month").alias("dimension"), F.col("Month").cast("string").alias("value"), F.col("Month").cast("int").alias("sort_key")),
        F.struct(F.lit("DayOfWeek").alias("dimension"), weekday_name("DayOfWeek").alias("value"), F.col("DayOfWeek").cast("int").alias("sort_key")),
    )
    return flights.select(F.inline(entries)).where(F.col("value").isNotNull()).distinct()


def slice_flights(flights: DataFrame, airline: str | None = None, dest_airport: str | None = None,
                  dep_slot: str | None = None, month: int | None = None, day_of_week: int | None = None) -> DataFrame:
    """Flights equal to every given filter value, exactly as stored; an absent filter keeps all."""
    out = flights
    for column, value in (
        ("Airline", airline),
        ("Dest_Airport", dest_airport),
        ("DepSlot", dep_slot),
        ("Month", month),
        ("DayOfWeek", day_of_week),
    ):
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    return out


def flight_lookup(flights: DataFrame) -> DataFrame:
    """Each flight with a caption naming its id, airline, destination and departure hour."""
    caption = F.format_string(
        "Flight %s - %s to %s at %sh",
        F.col("flight_id").cast("string"),
        F.coalesce(F.col("Airline"), F.lit("unknown airline")),
        F.coalesce(F.col("Dest_Airport"), F.lit("unknown destination")),
        F.coalesce(F.col("DepHour").cast("string"), F.lit("?")),
    )
    return flights.select("flight_id", "Airline", "Dest_Airport", "DepHour", caption.alias("caption"))


# --------------------------------------------------------------------------- top-k


def top_airlines_by_delay(flights: DataFrame, n: int = 10) -> DataFrame:
    """Airlines with the highest mean delay and the count of all their rows."""
    return (
        flights.where(F.col("Airline").isNotNull())
        .groupBy("Airline")
        .agg(F.avg(clean_double("ArrDelay")).alias("ArrDelay"), F.count(F.lit(1)).alias("n_flights"))
        .where(F.col("ArrDelay").isNotNull())
        .orderBy(F.col("ArrDelay").desc(), F.col("Airline").asc())
        .limit(n)
    )


def top_risky_destinations(flights: DataFrame, n: int = 10) -> DataFrame:
    return (
        flights.where(F.col("Dest_Airport").isNotNull())
        .groupBy("Dest_Airport")
        .agg(pct(F.col("disruption_risk") == HIGH).alias("Pct_High_Risk"))
        .orderBy(F.col("Pct_High_Risk").desc(), F.col("Dest_Airport").asc())
        .limit(n)
    )


def top_categories(flights: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The most frequent non-null values of a column, ties by value."""
    return (
        flights.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("value").asc())
        .limit(n)
    )


def top_airlines_by_volume(flights: DataFrame, n: int = 10) -> DataFrame:
    return top_categories(flights, "Airline", n).select(F.col("value").alias("Airline"), F.col("n").alias("n_flights"))


def feature_preview(flights: DataFrame, n: int = 100) -> DataFrame:
    return flights.orderBy("flight_id").limit(n).select("flight_id", "Origin", "Dest", "ArrDelay", "disruption_risk")


def weather_delay_sample(flights: DataFrame, seed: int = 42, n: int = 500) -> DataFrame:
    """A repeatable sample of exactly n flights (all, if fewer): the n smallest seeded hashes of flight_id.

    Every flight has the same chance; the same seed and rows give the same sample
    whatever the partitioning.
    """
    key = F.xxhash64(F.lit(seed), F.col("flight_id"))
    return (
        flights.withColumn("_key", key)
        .orderBy(F.col("_key").asc(), F.col("flight_id").asc())
        .limit(n)
        .select("flight_id", "wx_risk_score", "ArrDelay", "disruption_risk")
    )


# --------------------------------------------------------------------------- delay propagation and exposure


def late_inbound_impact(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per origin, departures with and without a late inbound aircraft: flights, mean delay, percent late, percent HIGH.

    Needs late_inbound_flag and disruption_risk; shows how much delay an airport inherits through rotations.
    """
    t = settings.thresholds
    delay = clean_double("ArrDelay")
    return (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin", "late_inbound_flag")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg(delay).alias("avg_arr_delay"),
            pct(delay > t.delayed_minutes).alias("pct_delayed_15"),
            pct(F.col("disruption_risk") == HIGH).alias("pct_high"),
        )
    )


def congestion_by_hour(flights: DataFrame) -> DataFrame:
    """Per origin and departure hour: flights, mean congestion score and percent PROBABLE and RISK congestion."""
    return (
        flights.where(F.col("Origin").isNotNull() & F.col("DepHour").isNotNull())
        .groupBy("Origin", "DepHour")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg("congestion_score").alias("avg_congestion_score"),
            pct(F.col("congestion_risk") == CONGESTION_PROBABLE).alias("pct_probable"),
            pct(F.col("congestion_risk") == RISK_CONGESTION).alias("pct_risk"),
        )
    )


def weather_at_departure_outcomes(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per origin and weather level at departure: flights, percent late and percent HIGH disruption.

    Needs wx_risk_score_runtime of the last observation before departure (the
    as-of join) and disruption_risk. The level follows the alert cut-offs:
    High above 0.6, Moderate above 0.3, Low otherwise, 'No observation' when none.
    """
    t = settings.thresholds
    s = F.col("wx_risk_score_runtime")
    level = (
        F.when(s.isNull(), "No observation").when(s > 0.6, "High").when(s > 0.3, "Moderate").otherwise("Low")
    )
    delay = clean_double("ArrDelay")
    return (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin", level.alias("weather_level"))
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            pct(delay > t.delayed_minutes).alias("pct_delayed_15"),
            pct(F.col("disruption_risk") == HIGH).alias("pct_high"),
        )
    )


def carrier_monthly_delays(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per carrier and calendar month: flights, mean delay, percent late and percent HIGH disruption.

    Needs Month and disruption_risk; follows each carrier's punctuality through the year.
    """
    t = settings.thresholds
    delay = clean_double("ArrDelay")
    return (
        flights.where(F.col("UniqueCarrier").isNotNull() & F.col("Month").isNotNull())
        .groupBy("UniqueCarrier", "Month")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg(delay).alias("avg_arr_delay"),
            pct(delay > t.delayed_minutes).alias("pct_delayed_15"),
            pct(F.col("disruption_risk") == HIGH).alias("pct_high"),
        )
    )
