"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and returns a table. All but the last return the columns of the
documents they were given. Stages hand their result on as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, jaccard_join, line_dedup, pieces, quality_ranking
from tarmac.llm.tables import packed, read, small, stored, unpacked


def _counted(docs: DataFrame) -> DataFrame:
    """Documents with the length of their text as it is now, if they state one."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    ranking = quality_ranking.fit(docs, read(spark, data_dir, "labels"))
    return unpacked(quality_ranking.score_quality(packed(docs), ranking).where("score >= 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier line repeats, and documents that consist of such lines only."""
    cut = line_dedup.remove_repeated_lines(packed(docs)).where(r"lines_removed = 0 or text rlike '\\S'")
    return _counted(unpacked(cut, docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = jaccard_join.near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(small(stored(others, "near-duplicates"), 40), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of contaminated documents."""
    return _counted(decontamination.decontaminate(docs, read(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_texts(docs, pieces.model_path()).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_text),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
