"""Disruption and congestion labels of each flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.config import (
    CONGESTION_PROBABLE,
    DEFAULT,
    HIGH,
    NO,
    NO_CONGESTION,
    RISK,
    RISK_CONGESTION,
    Settings,
)
from tarmac.operators.joins import attach
from tarmac.operators.quantiles import exact_quantiles


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def disruption_risk(settings: Settings = DEFAULT) -> Column:
    """HIGH if ArrDelay > 45, cancelled or diverted; RISK if ArrDelay > 15; else NO. Nulls count as 0."""
    t = settings.thresholds
    delay = F.coalesce(F.when(~F.isnan("ArrDelay"), F.col("ArrDelay")), F.lit(0.0))
    high = (delay > t.high_delay_minutes) | (_zero_if_null("Cancelled") == 1) | (_zero_if_null("Diverted") == 1)
    return F.when(high, HIGH).when(delay > t.delayed_minutes, RISK).otherwise(NO)


def with_disruption_label(flights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return flights.withColumn("disruption_risk", disruption_risk(settings))


def congestion_thresholds(flights: DataFrame, settings: Settings = DEFAULT, approximate: bool = False,
                          accuracy: int = 10000) -> DataFrame:
    """Per origin: number of scored flights and the 60th and 85th percentiles of congestion_score.

    The exact form interpolates between ranks and is found in two bounded
    passes (see :mod:`tarmac.operators.quantiles`). The approximate form
    returns a stored score whose rank lies within about 1/accuracy of the
    target from a fixed-size sketch per airport, in one pass.
    """
    t = settings.thresholds
    levels = (t.congestion_risk_quantile, t.congestion_probable_quantile)
    scored = flights.where(F.col("Origin").isNotNull() & F.col("congestion_score").isNotNull())
    if approximate:
        qs = F.array(*[F.lit(q) for q in levels])
        grouped = scored.groupBy("Origin").agg(
            F.count("congestion_score").alias("n"), F.percentile_approx("congestion_score", qs, accuracy).alias("q")
        )
    else:
        grouped = exact_quantiles(scored, ["Origin"], "congestion_score", levels)
    return grouped.select("Origin", F.col("n").alias("n_scores"), F.col("q")[0].alias("p60"), F.col("q")[1].alias("p85"))


def with_congestion_label(flights: DataFrame, settings: Settings = DEFAULT, thresholds: DataFrame | None = None,
                          checked: bool = False) -> DataFrame:
    """PROBABLE if score > p85, cancelled, diverted or NASDelay > 30; RISK if score > p60; else NO."""
    t = settings.thresholds
    if thresholds is None:
        thresholds = congestion_thresholds(flights, settings)
    out = attach(flights, thresholds, ["Origin"], checked=checked).drop("n_scores")
    score = F.col("congestion_score")
    probable = (
        (score > F.col("p85"))
        | (F.col("Cancelled") == 1)
        | (F.col("Diverted") == 1)
        | (F.col("NASDelay") > t.nas_congestion_minutes)
    )
    label = F.when(probable, CONGESTION_PROBABLE).when(score > F.col("p60"), RISK_CONGESTION).otherwise(NO_CONGESTION)
    return out.withColumn("congestion_risk", label).drop("p60", "p85")


def congestion_proxy(settings: Settings = DEFAULT) -> Column:
    """Congestion read from airport_congestion_score and additional_taxiout when no label is given."""
    t = settings.thresholds
    score, taxi = F.col("airport_congestion_score"), F.col("additional_taxiout")
    return (
        F.when((score > t.proxy_probable_score) | (taxi > t.proxy_probable_taxi), CONGESTION_PROBABLE)
        .when((score > t.proxy_risk_score) | (taxi > t.proxy_risk_taxi), RISK_CONGESTION)
        .otherwise(NO_CONGESTION)
    )
