"""Readers of the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.features import prepared_flights, stored
from tarmac.session import configure, table_path
from tarmac.sources.flights import current_flights, read_flight_records


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored flight versions of a data folder, with the declared schema."""
    configure(spark)
    return read_flight_records(spark, table_path(data_dir, "flight_records"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every flight, values as stored."""
    return current_flights(flight_records(spark, data_dir))


def delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every flight, with only those columns that the feed has."""
    configure(spark)
    return current_flights(read_flight_records(spark, table_path(data_dir, "flight_records"), as_delivered=True))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flights with NaN as null and calendar and clock fields."""
    return prepared_flights(current(spark, data_dir))


def stored_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared current flights written once to the shared folder, for jobs that read them several times."""
    return stored(prepared(spark, data_dir), "prepared-flights")
