"""Quality filtering by rules that vote, without labels.

Each rule looks at one property of a text and votes good, poor, or not at all
when the property is unclear or the text too short for it. Instead of asking a text
to pass every rule, expectation-maximisation estimates from all documents how
often each rule is right, and a text is kept if the votes make good quality the
likelier explanation.

Everything is computed with built-in SQL functions. The estimation works on the
table of vote patterns, which has three rows per rule to the power of the number of
rules at most, whatever the number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

_SPACES = "[ \\t-\\r]+"
_WINDOW = 5
ROUNDS = 20

#: For each rule: when it votes good, and when poor. Otherwise it abstains.
RULES = {
    "word_length": ("word_chars between 3 * n_words and 10 * n_words", "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "symbols": ("50 * n_symbols <= n_words", "5 * n_symbols > n_words"),
    "symbol_runs": ("20 * n_symbols <= word_chars", "10 * n_symbols > word_chars"),
    "repetition": ("20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
    "lines": ("n_lines > 1 and 10 * n_dup_lines <= n_lines", "n_lines > 1 and 3 * n_dup_lines > n_lines"),
    "capitals": ("5 * n_capitals <= word_chars", "5 * n_capitals > 2 * word_chars"),
    "exclamations": ("20 * n_exclamations <= n_words", "4 * n_exclamations > n_words"),
    "vocabulary": ("n_words >= 50 and n_distinct * n_distinct >= 4 * n_words", "n_words >= 50 and n_distinct * n_distinct < 2 * n_words"),
}


def _count_of(characters: str) -> Column:
    return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts of each whole text, one row per row of ``documents``; null counts as empty.

    doc_id; n_words; word_chars, the characters in words; n_symbols, characters
    of ``#*$%&|<>``; n_lines with a word, and n_dup_lines of them equal to an
    earlier one; n_repeat_words, words in runs of five words that the text has
    twice or more; n_distinct words; n_capitals (A-Z); n_exclamations.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lines = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.expr(f"transform(filter(split(text, '{_SPACES}'), w -> w <> ''), w -> xxhash64(w))").alias("words"),
        F.expr("filter(split(text, '\\n'), l -> trim(BOTH ' \\t\\n\\u000b\\u000c\\r' FROM l) <> '')").alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        _count_of("#*$%&|<>").alias("n_symbols"), _count_of(capitals).alias("n_capitals"), _count_of("!").alias("n_exclamations"),
    )
    following = ", ".join(f"get(words, i + {k})" for k in range(1, _WINDOW))
    windows = lines.select(
        "*", F.expr(f"transform(slice(words, 1, greatest(size(words) - {_WINDOW - 1}, 0)), (w, i) -> xxhash64(w, {following}))").alias("windows")
    )
    # Equal windows are neighbours once sorted; their places, in order, give the words they cover.
    placed = windows.withColumn(
        "sorted", F.expr("if(size(array_distinct(windows)) < size(windows), array_sort(transform(windows, (w, i) -> struct(w as w, i as i))), null)")
    )
    repeated = placed.withColumn(
        "places", F.expr("array_sort(transform(filter(sorted, (s, k) -> s.w = get(sorted, k - 1).w or s.w = get(sorted, k + 1).w), s -> s.i))")
    )
    covered = f"aggregate(places, struct(0L as n, 0 as upto), (a, i) -> struct(a.n + i + {_WINDOW} - greatest(i, a.upto) as n, i + {_WINDOW} as upto), a -> a.n)"
    return repeated.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.expr("bigint(size(lines) - size(array_distinct(lines)))").alias("n_dup_lines"),
        F.expr(f"coalesce({covered}, 0L)").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), F.expr("bigint(size(array_distinct(words)))").alias("n_distinct"),
        "n_capitals", "n_exclamations",
    )


def _log_odds(prior: float, right: dict[str, tuple[float, float]]) -> Column:
    """Log-odds that a text is good, given its votes and how often each rule is right on good and on poor texts."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, (good, poor) in right.items():
        odds += F.when(F.col(rule) > 0, math.log(good / (1 - poor))).when(F.col(rule) < 0, math.log((1 - good) / poor)).otherwise(0.0)
    return odds


def _posterior(prior: float, right: dict[str, tuple[float, float]]) -> Column:
    return 1 / (1 + F.exp(-_log_odds(prior, right)))


def estimate_rules(votes: DataFrame, rules: list[str], rounds: int = ROUNDS) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of good texts, and for each rule how often it is right on good and on poor ones.

    ``votes`` has a column for each rule: 1 good, -1 poor, 0 abstained. Each
    round weights the vote patterns by the current posterior. Every estimate
    keeps a small weight of its start, so a rule that never votes stays neutral
    and no estimate reaches 0 or 1. A poor vote never counts in favour of a text.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")), "vote-patterns")
    prior, right = 0.9, {rule: (0.98, 0.5) for rule in rules}
    for _ in range(rounds):
        weighted = patterns.withColumn("good", F.col("n") * _posterior(prior, right)).withColumn("poor", F.col("n") - F.col("good"))
        sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
        for rule in rules:
            for kind in ("good", "poor"):
                sums += [F.sum(F.when(F.col(rule) == vote, F.col(kind)).otherwise(0.0)).alias(f"{rule}{vote}{kind}") for vote in (1, -1)]
        s = weighted.agg(*sums).first()
        prior = ((s["good"] or 0) + 8) / ((s["n"] or 0) + 10)
        for rule in rules:
            good = (s[f"{rule}1good"] or 0) + 9, (s[f"{rule}-1good"] or 0) + 1
            poor = (s[f"{rule}-1poor"] or 0) + 7, (s[f"{rule}1poor"] or 0) + 3
            sure = min(max(good[0] / sum(good), 0.55), 0.999)
            right[rule] = sure, min(max(poor[0] / sum(poor), 1 - sure), 0.999)
    return prior, right


def filter_by_votes(documents: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """Decide for every document whether to keep it.

    Returns the columns of :func:`text_statistics`, the vote of each rule as
    vote_<rule>, base_failed (fewer than ten words, or more than a fifth of them
    in repeated runs), quality (posterior probability of good quality) and kept
    (not base_failed, and quality at least one half). The rules are judged on the
    texts that pass the base check, where their votes decide.
    """
    names = [f"vote_{rule}" for rule in rules]
    vote = {
        name: F.expr(f"case when n_words = 0 then 0 when {good} then 1 when {poor} then -1 else 0 end")
        for name, (good, poor) in zip(names, rules.values())
    }
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    votes = stored(text_statistics(documents).withColumns(vote).withColumn("base_failed", failed), "quality-votes")
    prior, right = estimate_rules(votes.where("not base_failed"), names)
    quality = votes.withColumn("quality", _posterior(prior, right))
    return quality.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
