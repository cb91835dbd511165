"""Null-aware scalar helpers: flags, clipping, rounding and scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0; a null condition counts as false."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def clean_double(c: str | Column) -> Column:
    """A double with NaN turned into null, so comparisons behave like SQL nulls."""
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x.cast("double"))


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip to [lo, hi] keeping nulls null (``greatest``/``least`` would skip them)."""
    x = col_(c)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return out


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals the way NumPy does: scale, round half to even, unscale."""
    scale = float(10**digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def minmax_scale(x: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """(x - lo) / (hi - lo); a constant group (lo = hi) gives 0.5 on every row, null rows included."""
    x, lo, hi = col_(x), col_(lo), col_(hi)
    return F.when(lo == hi, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def pct(condition: Column) -> Column:
    """Aggregate: percent of rows where the condition holds (null counts as false)."""
    return F.avg(flag(condition).cast("double")) * F.lit(100.0)


def share(condition: Column) -> Column:
    """Aggregate: share of rows where the condition holds (null counts as false)."""
    return F.avg(flag(condition).cast("double"))
