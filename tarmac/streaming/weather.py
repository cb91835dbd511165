"""Weather responses scored as they are stored.

A repeated obs_id is dropped however late it comes: the stream keeps every id it
has seen in its state store, so backfills count and repeats don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.weather import alerts_from_rows, parse_snapshots
from tarmac.streaming.sources import run_to_end


def distinct_responses(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["obs_id"])


def weather_risk_stream(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append each new response's runtime snapshot to a Parquet table (exactly-once file sink)."""
    scored = parse_snapshots(distinct_responses(stream)).select(
        "obs_id", "airport", "observed_at", "success", "wx_risk_score_runtime"
    )
    run_to_end(scored.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def hourly_alert_count_stream(stream: DataFrame, codes: DataFrame, output: str, checkpoint: str) -> None:
    """Maintain per (airport, hour of observed_at) counts of observations, failures and High alerts.

    Windows stay open for late responses, however late: the aggregate keeps
    one small row per airport and hour. Each batch rewrites the whole count
    table, so a replayed batch leaves it as it was.
    """
    alerts = alerts_from_rows(distinct_responses(stream), codes)
    counts = (
        alerts.where(F.col("observed_at").isNotNull())
        .groupBy("airport", F.window("observed_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count_if(~F.col("success")).alias("n_failed"),
            F.count_if(F.col("level") == "High").alias("n_high"),
        )
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={epoch}")
        batch.sparkSession.createDataFrame([(epoch,)], "epoch long").write.mode("overwrite").json(f"{output}/latest")

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def read_hourly_alert_counts(spark, output: str) -> DataFrame:
    epoch = spark.read.json(f"{output}/latest").collect()[0]["epoch"]
    return spark.read.parquet(f"{output}/batch={epoch}")
