"""Model-quality figures kept current as predictions are appended to the log.

The running state is the confusion-count table, one row per (true class,
predicted class); repeated log entries are dropped by their id, however late
they come. Each batch rewrites the count
table in full, so replays and restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.metrics import performance_from_counts
from tarmac.streaming.flights import committed_folders
from tarmac.streaming.sources import run_to_end


def confusion_count_stream(stream: DataFrame, output: str, checkpoint: str) -> None:
    counts = (
        stream.dropDuplicates(["log_id"])
        .where(F.col("y_true").isNotNull())
        .groupBy("y_true", "y_pred")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={epoch}")
        batch.sparkSession.createDataFrame([(epoch,)], "epoch long").write.mode("overwrite").json(f"{output}/latest")

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def read_performance(spark, output: str) -> DataFrame:
    """recent_performance from the latest committed confusion counts; empty log gives nulls and 0."""
    if committed_folders(spark, output):
        epoch = spark.read.json(f"{output}/latest").collect()[0]["epoch"]
        counts = spark.read.parquet(f"{output}/batch={epoch}")
    else:
        counts = spark.createDataFrame([], "y_true string, y_pred string, n long")
    return performance_from_counts(counts)
