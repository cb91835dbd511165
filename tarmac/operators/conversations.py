"""Operations-assistant conversations: message counts and exportable transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER, ASSISTANT = "user", "assistant"
SPEAKER_LABELS = {USER: "👤 You", ASSISTANT: "🤖 Assistant"}
SEPARATOR = "=" * 50


def dialogue_turns(messages: DataFrame) -> DataFrame:
    """User and assistant turns, each (conv_id, turn) once; system prompts are left out."""
    return messages.dropDuplicates(["conv_id", "turn"]).where(F.col("role").isin(USER, ASSISTANT))


def conversation_stats(messages: DataFrame) -> DataFrame:
    turns = dialogue_turns(messages)
    return turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("role") == USER).alias("n_user"),
        F.count_if(F.col("role") == ASSISTANT).alias("n_assistant"),
    )


def conversation_transcripts(messages: DataFrame) -> DataFrame:
    """One text per conversation: label, colon, message and a rule of '=' per turn, in turn order.

    Message text is kept byte for byte; a missing message is empty.
    """
    turns = dialogue_turns(messages)
    label = F.when(F.col("role") == USER, F.lit(SPEAKER_LABELS[USER])).otherwise(F.lit(SPEAKER_LABELS[ASSISTANT]))
    block = F.concat(label, F.lit(":\n"), F.coalesce(F.col("content"), F.lit("")), F.lit(f"\n\n{SEPARATOR}\n\n"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn"), block.alias("block"))))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["block"]), "").alias("transcript")
    )
