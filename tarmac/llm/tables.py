"""Stored tables and joins that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import scratch_path, table_path

#: A side is broadcast only if it has been counted and stays below this size.
MAX_BROADCAST_BYTES = 32_000_000
#: Rows that a Python worker receives at once.
ROWS_PER_BATCH = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of a data folder.

    Rows with whole texts are long, so Python workers get fewer of them at a time
    than by default, for this session from now on.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and go on from that copy.

    A lost executor then costs at most the tasks it was running, and several
    readers share one computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows fit the bound; otherwise a shuffle join is planned."""
    return F.broadcast(table) if table.count() * row_bytes <= MAX_BROADCAST_BYTES else table


def packed(documents: DataFrame) -> DataFrame:
    """doc_id and text, with all given columns but the text in one struct, whose names can't clash with an operator's."""
    others = [F.col(_quoted(c)) for c in documents.columns if c != "text"]
    return documents.select("doc_id", "text", F.struct(*others).alias("given_columns"))


def unpacked(rows: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The columns that :func:`packed` was given, with the text as it is now, and those that were added."""
    return rows.select(*(F.col("text") if c == "text" else F.col(f"given_columns.{_quoted(c)}").alias(c) for c in columns), *added)


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def first_of_each(rows: DataFrame, key: str, order: list[Column], most: int, share: str, shares: int = 64) -> DataFrame:
    """The first ``most`` rows of each key, with their rank from 1.

    Rows are first cut to as many in each share of a key, by a hash of the column
    ``share``, so no task ranks all rows of a frequent key.
    """
    part = Window.partitionBy(key, F.pmod(F.xxhash64(share), F.lit(shares))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")).where(F.col("rank") <= most)
