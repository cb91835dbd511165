"""Joining small per-group statistics back onto flight rows.

A statistic keyed by route, airport, carrier or hour has far fewer rows than
the flights it describes. Broadcasting it avoids shuffling the flights at
all, but only a table whose size has been checked may be broadcast: the
statistic is cached, counted, and broadcast when it stays under the bound;
otherwise the join is left to the planner (a shuffle join, split on skew by
adaptive execution). Several statistics are counted together in one job and
share one bound, smallest first. Work that ends with a stored table runs in
:func:`released`, which frees the cached statistics afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_ROWS_SETTING = "tarmac.broadcast.maxRows"

_held: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


@contextmanager
def released() -> Iterator[None]:
    """Free the statistics that the enclosed work caches; its results must be stored by then."""
    before = _held.set([])
    try:
        yield
    finally:
        for df in _held.get():
            df.unpersist()
        _held.reset(before)


def cached(df: DataFrame) -> DataFrame:
    """Cache a statistics table, until the enclosing :func:`released` ends."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _held.get() is not None:
        _held.get().append(df)
    return df


def max_broadcast_rows(df: DataFrame) -> int:
    try:
        value = df.sparkSession.conf.get(MAX_ROWS_SETTING, None)
    except Exception:
        value = None
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def bounded_all(tables: Mapping[str, DataFrame], max_rows: int | None = None) -> dict[str, DataFrame]:
    """Cache the statistics tables, count them in one job, and mark those within the bound for broadcast."""
    if not tables:
        return {}
    first = next(iter(tables.values()))
    limit = max_rows if max_rows is not None else max_broadcast_rows(first)
    tables = {name: cached(df) for name, df in tables.items()}
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()],
    )
    sizes = {row["name"]: row["n"] for row in counts.collect()}
    total, small = 0, set()
    for name in sorted(sizes, key=sizes.get):
        total += sizes[name]
        if total <= limit:
            small.add(name)
    # A larger table has each key once, so its share of any task is small enough to look up without sorting the flights.
    return {name: (F.broadcast(df) if name in small else df.hint("shuffle_hash")) for name, df in tables.items()}


def bounded(stats: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The statistics table, marked for broadcast if its row count is within the bound."""
    return bounded_all({"stats": stats}, max_rows)["stats"]


def attach(rows: DataFrame, stats: DataFrame, on: Sequence[str], checked: bool = False) -> DataFrame:
    """Left-join per-group statistics onto rows; null keys find no group.

    ``checked`` says the statistics have already been through :func:`bounded_all`.
    """
    return rows.join(stats if checked else bounded(stats), list(on), "left")
