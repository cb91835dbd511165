"""Runs of late flights that one aircraft carries from airport to airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import DEFAULT, Settings


def delay_chains(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per run of two or more late flights of an aircraft, each leaving from where the one before arrived.

    Needs flight_date. Flights without a tail number, date or departure time are left
    out first. Runs are found within each day of an aircraft and summed up there. Only
    a day's first run, if it continues the last one of an earlier day, and
    that last one are then put together by aircraft, so a task never holds all
    flights of a busy aircraft.
    """
    late = F.coalesce(~F.isnan("ArrDelay") & (F.col("ArrDelay") > settings.thresholds.late_inbound_minutes), F.lit(False))
    rows = flights.where("TailNum is not null and flight_date is not null and DepTime is not null").select(
        "TailNum", "flight_date", "flight_id", "Origin", "Dest", "ArrDelay", late.alias("late"), F.struct("DepTime", "flight_id").alias("place")
    )
    last = F.struct("late", "Dest")
    day = Window.partitionBy("TailNum", "flight_date").orderBy("place")
    days = rows.groupBy("TailNum", "flight_date").agg(F.max_by(last, "place").alias("last"))
    days = days.select("TailNum", "flight_date", F.lag("last").over(Window.partitionBy("TailNum").orderBy("flight_date")).alias("carried"))

    rows = rows.withColumns({"before": F.lag(last).over(day), "first": F.row_number().over(day) == 1}).join(days, ["TailNum", "flight_date"])
    before = F.when(F.col("first"), F.col("carried")).otherwise(F.col("before"))
    rows = rows.withColumn("begins", F.col("late") & ~F.coalesce(before["late"] & (before["Dest"] == F.col("Origin")), F.lit(False)))
    # Runs of a day are numbered from 1; number 0 continues the run that an earlier day ended with.
    rows = rows.withColumn("run", F.sum(F.col("begins").cast("long")).over(day))
    rows = rows.withColumn("last_run", F.max("run").over(Window.partitionBy("TailNum", "flight_date"))).where("late")

    totals = [F.sum("n_flights").alias("n_flights"), F.sum("total_delay").alias("total_delay")]
    runs = rows.withColumns({"n_flights": F.lit(1), "total_delay": F.col("ArrDelay")}).groupBy("TailNum", "flight_date", "run", "last_run").agg(
        F.min_by(F.struct("flight_id", "Origin"), "place").alias("start"), F.max_by("Dest", "place").alias("Dest"), *totals
    )
    columns = ["start.flight_id", "TailNum", "start.Origin", "Dest", "n_flights", "total_delay"]
    edge = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    place = F.struct("flight_date", "run")
    joined = runs.where(edge).withColumn(
        "chain", F.sum((F.col("run") > 0).cast("long")).over(Window.partitionBy("TailNum").orderBy("flight_date", "run"))
    )
    joined = joined.groupBy("TailNum", "chain").agg(F.min_by("start", place).alias("start"), F.max_by("Dest", place).alias("Dest"), *totals)
    chains = runs.where(~edge).select(*columns).unionByName(joined.select(*columns)).where("n_flights > 1")
    return chains.withColumnRenamed("flight_id", "first_flight_id")
