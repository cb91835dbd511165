"""Corpus jobs over the stored tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, language_id, pieces, quality_ranking, toxicity, warc
from tarmac.llm.fill_in_middle import fill_in_middle, restored
from tarmac.llm.jaccard_join import near_duplicate_groups
from tarmac.llm.line_dedup import remove_repeated_lines
from tarmac.llm.phrases import collocations
from tarmac.llm.passages import remove_repeated_passages
from tarmac.llm.quality_rules import filter_by_votes
from tarmac.llm.tables import read, small, stored
from tarmac.llm.template_extraction import extract_main_text
from tarmac.llm.training import held_out
from tarmac.session import scratch_path


def _judged(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    """Scores with their decision, and whether the document was kept from training."""
    return scores.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones outside the held-out fifth."""
    documents = read(spark, data_dir, "documents")
    weights, intercept = toxicity.fit(documents, read(spark, data_dir, "labels"), folds=5, fold=0)
    return _judged(toxicity.score_toxicity(documents, weights, intercept), 5, 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat each other almost word for word: the group of every document."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), size=3, percent=90)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, read the archives back, and list the captures found in them, and whether their payloads are intact."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    page = F.regexp_extract("metadata.fields", r"(?m)^page-id: (-?\d+)", 1).try_cast("long")
    captures = warc.read_captures(spark, path).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "intact", "record_id", F.col("refers_to").alias("original")
    )
    captures = stored(captures, "captures")
    wanted = captures.select(F.col("original").alias("record_id")).distinct()
    originals = captures.join(wanted, "record_id", "left_semi").select(F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"))
    # Only revisits are looked up: joined with the others, all responses would meet under the null key.
    revisits = captures.where("original is not null").join(small(originals, 100), "original", "left")
    responses = captures.where("original is null").withColumn("refers_to", F.lit(None).cast("long"))
    return revisits.unionByName(responses).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learned from preferences between labelled ones outside the held-out third."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    ranking = quality_ranking.fit(documents, read(spark, data_dir, "labels"), folds=3, fold=1)
    return _judged(quality_ranking.score_quality(documents, ranking), 3, 1)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain benchmark items, and how much of them."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_items(documents, read(spark, data_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less the lines that an earlier line repeats."""
    return remove_repeated_lines(read(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    model = pieces.model_path()
    encoded = pieces.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), model)
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), pieces.SPACE, " ")
    return pieces.decode_texts(encoded, model).select("doc_id", "n_tokens", "token_ids", same.alias("round_trip"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def voted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts that the rules look at."""
    return filter_by_votes(read(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of the rest."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in a middle, with digests of the result and of the text restored from it."""
    rows = fill_in_middle(read(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored()).alias("restored_sha256")
    )


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the given languages outside the held-out fifth."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(documents, language_id.fit(documents, folds=5, fold=0))
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best, with the counts behind their scores."""
    return collocations(read(spark, data_dir, "documents"))
