"""Thresholds, weights and class names used across the library.

The defaults are the values the operations team scores flights with.
They are gathered here so a deployment can change one number in one place
(`dataclasses.replace(DEFAULT, ...)`) instead of hunting through operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Disruption classes, in alphabetical order; this is also the model's class index order.
HIGH = "HIGH_DISRUPTION"
NO = "NO_DISRUPTION"
RISK = "RISK_DISRUPTION"
DISRUPTION_CLASSES = (HIGH, NO, RISK)

# Congestion classes.
CONGESTION_PROBABLE = "CONGESTION_PROBABLE"
RISK_CONGESTION = "RISK_CONGESTION"
NO_CONGESTION = "NO_CONGESTION"
CONGESTION_CLASSES = (CONGESTION_PROBABLE, NO_CONGESTION, RISK_CONGESTION)

# Date formats tried in order when parsing the feed's Date column.
DATE_FORMATS = ("dd-MM-yyyy", "d/M/yyyy", "yyyy-MM-dd")

# WMO weather codes that count as hard weather besides every code >= 80.
HARD_WEATHER_CODES = (61, 63, 65, 71, 73, 75)

KMH_TO_KNOTS = 0.539957


@dataclass(frozen=True)
class Weights:
    """Linear weights of the composite scores."""

    # Delay risk index: route mean delay, carrier delay rate, route cancel rate.
    dri_route_delay: float = 0.5
    dri_carrier: float = 0.3
    dri_cancel: float = 0.2
    # Weather history score: own delay share, route weather rate, seasonality.
    wx_share: float = 0.4
    wx_route: float = 0.3
    wx_season: float = 0.3
    # Congestion score: taxi-out excess, taxi-in excess, origin density,
    # destination density, airspace (NAS) score.
    cg_taxiout: float = 0.25
    cg_taxiin: float = 0.20
    cg_origin_density: float = 0.20
    cg_dest_density: float = 0.15
    cg_system: float = 0.20


@dataclass(frozen=True)
class Thresholds:
    """Cut-offs of flags, labels and rules."""

    delayed_minutes: float = 15.0          # "late" flight and RISK disruption
    high_delay_minutes: float = 45.0       # HIGH disruption
    nas_congestion_minutes: float = 30.0   # airspace delay that implies congestion
    congestion_risk_quantile: float = 0.60
    congestion_probable_quantile: float = 0.85
    taxiout_baseline_quantile: float = 0.10
    taxiout_excess_quantile: float = 0.25
    taxiin_excess_quantile: float = 0.25
    short_turnaround_minutes: float = 45.0
    late_inbound_minutes: float = 30.0
    weather_history_rate: float = 0.05
    # Proxy congestion label when no label is given.
    proxy_probable_score: float = 0.7
    proxy_probable_taxi: float = 10.0
    proxy_risk_score: float = 0.4
    proxy_risk_taxi: float = 5.0
    # Action rules.
    long_taxi_minutes: float = 5.0
    long_haul_miles: float = 1500.0
    cost_dri: float = 0.7
    weather_score: float = 0.6
    weather_route_rate: float = 0.5
    congestion_advisory: float = 0.7


@dataclass(frozen=True)
class Settings:
    weights: Weights = field(default_factory=Weights)
    thresholds: Thresholds = field(default_factory=Thresholds)
    date_formats: tuple[str, ...] = DATE_FORMATS


DEFAULT = Settings()
