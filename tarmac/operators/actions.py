"""Operational actions, alerts and context records for scored flights.

Rules are column expressions over a joined (prediction, flight features)
row, so a whole prediction log is handled in one narrow stage after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.config import (
    CONGESTION_PROBABLE,
    DEFAULT,
    HIGH,
    RISK,
    RISK_CONGESTION,
    Settings,
)
from tarmac.operators.labels import congestion_proxy

# What action rules and context records read of a flight's features.
INPUTS = (
    "Origin", "Dest", "Airline", "DepHour", "DepSlot", "Distance", "airport_congestion_score", "flights_origin_hour", "additional_taxiout",
    "late_inbound_flag", "short_turnaround_flag", "route_mean_delay", "route_cancel_rate", "carrier_delay_rate", "DelayRiskIndex",
    "wx_route_delay_rate", "wx_risk_score",
)

# Action codes in the order they are listed for a flight.
ACTION_CODES = (
    "SUMMARY",
    "FLOW_RESEQUENCE",
    "FLOW_GATES",
    "ROTATION",
    "TAXI_OUT",
    "PASSENGERS",
    "COST",
    "WEATHER",
    "ESCALATE",
    "WATCH",
    "ROUTINE",
)

# What each action but the summary asks the duty team to do.
ACTION_ADVICE = {
    "FLOW_RESEQUENCE": "Congestion probable: spread out nearby movements and resequence departures.",
    "FLOW_GATES": "Congestion risk: review gate and stand plans.",
    "ROTATION": "Tight rotation: consider swapping aircraft or crew, or adding ground time.",
    "TAXI_OUT": "Long taxi-out expected: plan for extra taxi time.",
    "PASSENGERS": "Long-haul flight at risk: protect onward connections.",
    "COST": "High delay-risk index: prepare rerouting options and a budget.",
    "WEATHER": "Weather exposure: add time margins.",
    "ESCALATE": "High disruption: inform the duty manager and plan within 30 minutes.",
    "WATCH": "Disruption and congestion risk: review 60 and 30 minutes before departure.",
    "ROUTINE": "No specific action.",
}


def action_list(disruption: Column, congestion: Column, settings: Settings = DEFAULT) -> Column:
    """Ordered array of the action codes whose rule holds; a null value fails its rule."""
    t = settings.thresholds
    d, c = disruption, congestion

    def when(cond: Column, code: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))

    rules = [
        when((F.col("late_inbound_flag") == 1) | (F.col("short_turnaround_flag") == 1), "ROTATION"),
        when(F.col("additional_taxiout") > t.long_taxi_minutes, "TAXI_OUT"),
        when((F.col("Distance") > t.long_haul_miles) & d.isin(RISK, HIGH), "PASSENGERS"),
        when((F.col("DelayRiskIndex") > t.cost_dri) & (d == HIGH), "COST"),
        when((F.col("wx_risk_score") > t.weather_score) | (F.col("wx_route_delay_rate") > t.weather_route_rate), "WEATHER"),
        when(d == HIGH, "ESCALATE"),
        when((d == RISK) & c.isin(RISK_CONGESTION, CONGESTION_PROBABLE), "WATCH"),
    ]
    flow = [when(c == CONGESTION_PROBABLE, "FLOW_RESEQUENCE"), when(c == RISK_CONGESTION, "FLOW_GATES")]
    fired = F.array_compact(F.array(*flow, *rules))
    routine = F.when(F.size(fired) == 0, F.array(F.lit("ROUTINE"))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(F.lit("SUMMARY")), fired, routine)


def recommend_actions(scored: DataFrame, settings: Settings = DEFAULT, congestion_col: str | None = None) -> DataFrame:
    """One row per (log_id, position) of the ordered actions of each scored flight.

    ``scored`` joins predictions (log_id, flight_id, y_pred) with flight
    features. Without a congestion label column, the proxy label from airport
    congestion and extra taxi-out is used.
    """
    congestion = F.col(congestion_col) if congestion_col else congestion_proxy(settings)
    actions = action_list(F.col("y_pred"), congestion, settings)
    return scored.select("log_id", "flight_id", F.posexplode(actions).alias("_pos", "action")).select(
        "log_id", "flight_id", (F.col("_pos") + 1).cast("int").alias("position"), "action"
    )


def action_advice(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per prediction: its ordered action codes and a text for each, for people to read.

    The summary's text names the predicted class, the congestion and the class
    probabilities; a missing class is unknown, a missing probability 0.
    """
    congestion = congestion_proxy(settings)

    def words(c: Column) -> Column:
        return F.coalesce(F.lower(F.replace(c, F.lit("_"), F.lit(" "))), F.lit("unknown"))

    probabilities = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in ("proba_no", "proba_risk", "proba_high")]
    summary = F.format_string(
        "Predicted class: %s; congestion: %s; probabilities NO=%.2f, RISK=%.2f, HIGH=%.2f",
        words(F.col("y_pred")), words(congestion), *probabilities,
    )
    texts = F.create_map(*[F.lit(x) for pair in ACTION_ADVICE.items() for x in pair])
    listed = scored.select("log_id", "flight_id", action_list(F.col("y_pred"), congestion, settings).alias("actions"), summary.alias("_summary"))
    advice = F.transform("actions", lambda a: F.coalesce(F.try_element_at(texts, a), F.col("_summary")))
    return listed.select("log_id", "flight_id", "actions", advice.alias("advice"))


def flight_alerts(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Alert level from the predicted class, plus congestion and weather advisories."""
    t = settings.thresholds
    level = (
        F.when(F.col("y_pred") == HIGH, "ESCALATE")
        .when(F.col("y_pred") == RISK, "ENHANCED_MONITORING")
        .otherwise("NORMAL")
    )
    return scored.select(
        "log_id",
        "flight_id",
        level.alias("alert_level"),
        F.coalesce(F.col("airport_congestion_score") > t.congestion_advisory, F.lit(False)).alias("congestion_advisory"),
        F.coalesce(F.col("wx_risk_score") > t.weather_score, F.lit(False)).alias("weather_advisory"),
    )


def probability_map() -> Column:
    return F.create_map(
        F.lit(HIGH), F.col("proba_high"), F.lit("NO_DISRUPTION"), F.col("proba_no"), F.lit(RISK), F.col("proba_risk")
    )


def prediction_context(scored: DataFrame) -> DataFrame:
    """One nested record per scored flight: flight, prediction, risk factors, operations, current weather.

    ``scored`` holds prediction, flight features and the origin's current
    observation (columns prefixed ``wx_now_``). The record is also rendered
    as JSON for downstream assistants.
    """
    probs = [F.col("proba_high"), F.col("proba_no"), F.col("proba_risk")]
    best = F.greatest(*probs)
    context = F.struct(
        F.struct(
            F.col("Airline").alias("airline"),
            F.col("Dest").alias("destination"),
            F.col("DepHour").alias("departure_hour"),
            F.col("Distance").alias("distance"),
            F.col("DepSlot").alias("time_slot"),
        ).alias("flight"),
        F.struct(
            F.col("y_pred").alias("predicted_label"),
            (best * F.lit(100.0)).alias("confidence_pct"),
            probability_map().alias("probabilities"),
        ).alias("prediction"),
        F.struct(
            F.col("airport_congestion_score"),
            F.col("wx_risk_score"),
            (F.col("late_inbound_flag") == 1).alias("late_inbound"),
            (F.col("short_turnaround_flag") == 1).alias("short_turnaround"),
            F.col("DelayRiskIndex"),
            F.col("route_mean_delay"),
            F.col("carrier_delay_rate"),
        ).alias("risk_factors"),
        F.struct(
            F.col("flights_origin_hour").cast("int").alias("flights_origin_hour"),
            F.col("additional_taxiout"),
            F.col("route_cancel_rate"),
        ).alias("operational_context"),
        F.struct(
            F.col("wx_now_obs_id").alias("obs_id"),
            F.col("wx_now_observed_at").alias("observed_at"),
            F.col("wx_now_wind_speed_kt").alias("wind_speed_kt"),
            F.col("wx_now_description").alias("description"),
            F.col("wx_now_score").alias("risk_score"),
            F.col("wx_now_level").alias("alert_level"),
        ).alias("current_weather"),
    )
    return scored.select("log_id", "flight_id", context.alias("context")).withColumn(
        "context_json", F.to_json("context")
    )
