"""Jobs over logged predictions joined to flight features: actions, alerts and context records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import tables
from tarmac.jobs import weather as weather_jobs
from tarmac.jobs.reports import weather_scored
from tarmac.operators import actions
from tarmac.operators.joins import attach
from tarmac.operators.weather import latest_weather_by_airport
from tarmac.plans import features as plan
from tarmac.session import configure, table_path
from tarmac.sources.predictions import distinct_predictions, read_prediction_log


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log, each entry once."""
    configure(spark)
    return distinct_predictions(read_prediction_log(spark, table_path(data_dir, "risk_predictions")))


def scored_flights(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Each logged prediction with the features of its current flight; logs without one are left out.

    Both sides grow with the data, so this is a shuffle join on flight_id;
    adaptive execution splits a flight that is logged unusually often.
    ``features`` are those that actions and context records read, unless given.
    """
    if features is None:
        features = plan.enriched_flights(tables.current(spark, data_dir), columns=actions.INPUTS)
    log = predictions(spark, data_dir).select("log_id", "flight_id", "y_pred", "proba_high", "proba_no", "proba_risk")
    return log.join(features, "flight_id", "inner")


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered action codes for each logged prediction with a current flight."""
    return actions.recommend_actions(scored_flights(spark, data_dir))


def flight_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert level and congestion and weather advisories for each logged prediction."""
    features = weather_scored(spark, data_dir, traffic=True).select("flight_id", "airport_congestion_score", "wx_risk_score")
    return actions.flight_alerts(scored_flights(spark, data_dir, features))


def action_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable advice for each logged prediction with a current flight: a text for every recommended action."""
    return actions.action_advice(scored_flights(spark, data_dir))


def prediction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested context of each scored flight with its origin's latest observation and dashboard alert."""
    snapshots = weather_jobs.snapshots(spark, data_dir)
    latest = latest_weather_by_airport(snapshots).select("airport", "obs_id")
    alerts = weather_jobs.weather_alerts(spark, data_dir)
    now = latest.join(alerts.drop("airport"), "obs_id", "left").select(
        F.col("airport").alias("Origin"),
        *[F.col(c).alias(f"wx_now_{c}") for c in ("obs_id", "observed_at", "wind_speed_kt", "description")],
        F.col("score").alias("wx_now_score"),
        F.col("level").alias("wx_now_level"),
    )
    # One row per airport with a successful observation, broadcast after a size check.
    scored = attach(scored_flights(spark, data_dir), now, ["Origin"])
    return actions.prediction_context(scored)
