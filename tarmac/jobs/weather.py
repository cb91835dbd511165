"""Weather jobs: snapshots, descriptions, dashboard alerts, latest observation and the flight as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs import tables
from tarmac.operators import weather as wx
from tarmac.plans.features import stored
from tarmac.session import configure, scratch_path, table_path
from tarmac.sources import weather as src


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather-service responses of a data folder."""
    configure(spark)
    return src.read_payloads(spark, table_path(data_dir, "weather_payloads"))


def weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The WMO code descriptions of a data folder."""
    return src.read_weather_codes(spark, table_path(data_dir, "weather_codes"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot of every distinct observation, unstored."""
    return src.ingest_weather(payloads(spark, data_dir))


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshots of every distinct observation, failed payloads included, stored and read back."""
    out = scratch_path(spark, "weather-snapshots")
    snapshots(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def weather_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The WMO description of each observation."""
    return src.weather_descriptions(payloads(spark, data_dir), weather_codes(spark, data_dir))


def weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's score, level and description of each observation."""
    return src.weather_alerts(payloads(spark, data_dir), weather_codes(spark, data_dir))


def latest_weather_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful observation of each airport."""
    return wx.latest_weather_by_airport(snapshots(spark, data_dir))


def flight_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current flight with the last successful observation at its origin before departure."""
    flights = wx.departure_instant(tables.prepared(spark, data_dir))
    # Both sides of the merge read the parsed observations, so they are parsed once and stored.
    return wx.flight_weather_asof(flights, stored(snapshots(spark, data_dir), "weather-snapshots"))


def hourly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming hourly alert counts."""
    return wx.hourly_alert_counts(weather_alerts(spark, data_dir))
