"""Weather risk scores of one observation.

Two scores exist because two consumers use them: the runtime score feeds the
flight snapshot, the alert score drives the dashboard's weather banner. They
weigh wind differently. Terms are added as doubles in a fixed order, since the
order decides values such as 0.2 + 0.1 > 0.3 and therefore alert levels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.config import HARD_WEATHER_CODES
from tarmac.functions.columns import col_


def _hard_weather(code: Column) -> Column:
    return (code >= 80) | code.isin(*HARD_WEATHER_CODES)


def runtime_risk(wind_kt: str | Column, precip_mm: str | Column, cloud_pct: str | Column, code: str | Column) -> Column:
    """Runtime score in [0, 1]: wind 0.1/0.3/0.5, precipitation 0.1/0.3, cloud 0.1, hard weather 0.3.

    A null input adds nothing.
    """
    w, p, c, k = col_(wind_kt), col_(precip_mm), col_(cloud_pct), col_(code)
    wind = F.when(w.isNull(), 0.0).when(w <= 10, 0.1).when(w <= 20, 0.3).otherwise(0.5)
    rain = F.when((p > 0) & (p <= 1), 0.1).when(p > 1, 0.3).otherwise(0.0)
    cloud = F.when(c > 80, 0.1).otherwise(0.0)
    hard = F.when(_hard_weather(k), 0.3).otherwise(0.0)
    score = F.lit(0.0) + wind + rain + cloud + hard
    return F.when(score > 1.0, 1.0).when(score < 0.0, 0.0).otherwise(score)


def alert_risk(wind_kt: str | Column, precip_mm: str | Column, cloud_pct: str | Column, code: str | Column) -> Column:
    """Dashboard score in [0, 1]: wind 0.2/0.4 above 10/20 kt, precipitation 0.1/0.3, cloud 0.1, hard weather 0.3."""
    w, p, c, k = col_(wind_kt), col_(precip_mm), col_(cloud_pct), col_(code)
    wind = F.when(w > 20, 0.4).when(w > 10, 0.2).otherwise(0.0)
    rain = F.when(p > 1, 0.3).when(p > 0, 0.1).otherwise(0.0)
    cloud = F.when(c > 80, 0.1).otherwise(0.0)
    hard = F.when(_hard_weather(k), 0.3).otherwise(0.0)
    score = F.lit(0.0) + wind + rain + cloud + hard
    return F.when(score > 1.0, 1.0).otherwise(score)


def alert_level(score: str | Column) -> Column:
    s = col_(score)
    return F.when(s > 0.6, "High").when(s > 0.3, "Moderate").when(s.isNotNull(), "Low")
