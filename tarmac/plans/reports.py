"""Composite report jobs: operational insights, the monitoring run and the dashboard refresh."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import drift, metrics, reports
from tarmac.operators.weather import latest_weather_by_airport

LONG_SCHEMA = "section string, item string, position int, metric string, value double"


def operational_insights(flights: DataFrame) -> dict[str, DataFrame]:
    """The airline ranking, risky routes, risky hours and weather share; a part is skipped when its columns are absent."""
    cols = set(flights.columns)
    out: dict[str, DataFrame] = {}
    if {"Airline", "ArrDelay"} <= cols:
        out["airlines"] = reports.delays_by_airline(flights)
    if {"Origin", "Dest", "disruption_risk"} <= cols:
        out["routes"] = reports.route_high_risk(flights)
    if {"DepHour", "disruption_risk"} <= cols:
        out["hours"] = reports.hour_high_risk(flights)
    if "wx_risk_score" in cols:
        out["weather"] = reports.weather_high_share(flights)
    return out


def _long(section: str, df: DataFrame, item: Column, metrics_: list[str], order: list[Column] | None) -> DataFrame:
    """One row per (item, metric) of a small report table, with the item's rank in the report's order."""
    if order:
        # Reports are small aggregates (one row per airline, route or hour), so one ordered task suffices.
        df = df.withColumn("_position", F.row_number().over(Window.orderBy(*order)))
    else:
        df = df.withColumn("_position", F.lit(1))
    return df.select(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        F.col("_position").cast("int").alias("position"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics_])),
    )


def insights_table(insights: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    if "airlines" in insights:
        parts.append(
            _long(
                "airlines",
                insights["airlines"],
                F.col("Airline"),
                ["avg_arr_delay", "pct_delayed_15", "n_flights"],
                [F.col("pct_delayed_15").desc(), F.col("Airline").asc()],
            )
        )
    if "routes" in insights:
        parts.append(
            _long(
                "routes",
                insights["routes"],
                F.concat_ws("-", "Origin", "Dest"),
                ["n", "share"],
                [F.col("n").desc(), F.col("Origin").asc(), F.col("Dest").asc()],
            )
        )
    if "hours" in insights:
        parts.append(
            _long("hours", insights["hours"], F.col("DepHour"), ["n", "share"], [F.col("n").desc(), F.col("DepHour").asc()])
        )
    if "weather" in insights:
        parts.append(_long("weather", insights["weather"], F.lit(None), ["pct_high_weather"], None))
    return reduce(lambda x, y: x.unionByName(y), parts)


def monitoring_tables(sided_flights: DataFrame, log: DataFrame, flights: DataFrame) -> dict[str, DataFrame]:
    """Drift of the current side against the baseline, logged-prediction performance, operational insights."""
    out = {
        "drift": drift.drift_report_sided(sided_flights),
        "category_shares": drift.category_shares(sided_flights),
        "performance": metrics.recent_performance(log),
        "confusion_matrix": metrics.confusion_matrix(log),
    }
    out.update({f"insight_{k}": v for k, v in operational_insights(flights).items()})
    return out


def monitoring_long(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The monitoring run as one long table: (section, item, position, metric, value)."""
    d = tables["drift"]
    drift_long = d.select(
        F.lit("drift").alias("section"),
        F.col("feature").alias("item"),
        F.lit(1).alias("position"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for m in ("mean_ref", "mean_cur", "delta_mean", "std_ref", "std_cur", "quant_diff", "l1_dist")
                ]
            )
        ),
    ).where(F.col("value").isNotNull() | (F.col("metric") != "l1_dist"))
    perf = tables["performance"].select(
        F.lit("performance").alias("section"),
        F.lit("all").alias("item"),
        F.lit(1).alias("position"),
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
                F.struct(F.lit("f1_macro").alias("metric"), F.col("f1_macro").alias("value")),
                F.struct(F.lit("n_samples").alias("metric"), F.col("n_samples").cast("double").alias("value")),
            )
        ),
    )
    insights = insights_table({k[len("insight_"):]: v for k, v in tables.items() if k.startswith("insight_")})
    insights = insights.withColumn("section", F.concat(F.lit("insight:"), F.col("section")))
    return drift_long.unionByName(perf).unionByName(insights)


def dashboard_tables(sliced: DataFrame, snapshots: DataFrame, alerts: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the dashboard, over one slice of enriched flights."""
    latest = latest_weather_by_airport(snapshots).select("airport", "obs_id")
    airport_weather = latest.join(alerts.drop("airport"), "obs_id", "left")
    return {
        "kpis": reports.delay_kpis(sliced),
        "label_distribution": reports.label_distribution(sliced),
        "monthly_delay": reports.monthly_delay(sliced),
        "top_airlines_by_delay": reports.top_airlines_by_delay(sliced),
        "hourly_risk_profile": reports.hourly_risk_profile(sliced),
        "top_risky_destinations": reports.top_risky_destinations(sliced),
        "weather_delay_sample": reports.weather_delay_sample(sliced),
        "histograms": reports.feature_histogram(sliced),
        "describe_congestion": reports.describe_numeric(sliced),
        "top_destinations": reports.top_categories(sliced, "Dest_Airport"),
        "profile": reports.table_profile(sliced),
        "preview": reports.feature_preview(sliced),
        "operations_summary": reports.operations_summary(sliced),
        "top_airlines_by_volume": reports.top_airlines_by_volume(sliced),
        "airport_weather": airport_weather,
    }


def as_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All report tables as (report, row) pairs, each row rendered as JSON."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
        for name, df in tables.items()
    ]
    return reduce(lambda x, y: x.unionByName(y), parts)
