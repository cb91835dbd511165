"""Calendar and clock fields of the flight feed.

Clock values arrive as packed ``hhmm`` integers with no time zone, and dates
as text in one of several day-first layouts. These helpers turn both into
numbers with integer arithmetic only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.config import DATE_FORMATS
from tarmac.functions.columns import col_, flag

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
PEAK_HOURS = (7, 8, 9, 10, 17, 18, 19, 20)


def parse_date(c: str | Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Trimmed text parsed with the first format that fits; junk or impossible dates give null."""
    text = F.trim(col_(c))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def clock_hour(c: str | Column) -> Column:
    """Hour of an ``hhmm`` value: value div 100, unvalidated (2400 gives 24)."""
    return (col_(c).cast("long") / F.lit(100)).cast("int")


def clock_minute(c: str | Column) -> Column:
    """Minutes part of an ``hhmm`` value."""
    return (col_(c).cast("long") % F.lit(100)).cast("int")


def minutes_since_epoch(date: str | Column, hhmm: str | Column) -> Column:
    """Instant of a clock value on a date, in minutes: epoch day x 1440 + hour x 60 + minute."""
    t = col_(hhmm).cast("long")
    return (
        F.unix_date(col_(date)).cast("long") * F.lit(1440)
        + (t / F.lit(100)).cast("long") * F.lit(60)
        + t % F.lit(100)
    )


def is_weekend(day_of_week: str | Column) -> Column:
    """1 for Saturday (6) and Sunday (7) of an ISO weekday number; null gives 0."""
    return flag(col_(day_of_week).isin(6, 7))


def is_peak_hour(hour: str | Column) -> Column:
    return flag(col_(hour).isin(*PEAK_HOURS))


def day_slot(hour: str | Column) -> Column:
    """MORNING 6-11, AFTERNOON 12-17, EVENING 18-23, NIGHT otherwise (null and 24 included)."""
    h = col_(hour)
    return (
        F.when((h >= 6) & (h < 12), F.lit("MORNING"))
        .when((h >= 12) & (h < 18), F.lit("AFTERNOON"))
        .when((h >= 18) & (h < 24), F.lit("EVENING"))
        .otherwise(F.lit("NIGHT"))
    )


def weekday_name(day_of_week: str | Column) -> Column:
    d = col_(day_of_week)
    out = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(WEEKDAY_NAMES, start=1))):
        out = F.when(d == i, F.lit(name)).otherwise(out)
    return out
