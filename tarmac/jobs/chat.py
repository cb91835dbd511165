"""Jobs over operations-assistant conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import conversations
from tarmac.session import configure, table_path
from tarmac.sources.chat import read_messages


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations-assistant messages of a data folder."""
    configure(spark)
    return read_messages(spark, table_path(data_dir, "ops_chat"))


def conversation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, assistant and total messages per conversation."""
    return conversations.conversation_stats(messages(spark, data_dir))


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exportable text per conversation."""
    return conversations.conversation_transcripts(messages(spark, data_dir))
