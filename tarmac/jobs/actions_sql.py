"""Reference SQL (DuckDB dialect) for the action and alert jobs."""

from tarmac.jobs.features_sql import ENRICHED_CTES

_JOINED = "WITH " + ENRICHED_CTES + """,
log AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id) AS _rn FROM risk_predictions) WHERE _rn = 1
),
j AS (
  SELECT l.log_id, l.y_pred AS d, e.*,
    CASE WHEN e.airport_congestion_score > 0.7 OR e.additional_taxiout > 10 THEN 'CONGESTION_PROBABLE'
         WHEN e.airport_congestion_score > 0.4 OR e.additional_taxiout > 5 THEN 'RISK_CONGESTION'
         ELSE 'NO_CONGESTION' END AS c
  FROM log l JOIN enriched e ON l.flight_id = e.flight_id
)
"""

RECOMMEND_ACTIONS_SQL = _JOINED + """,
fired AS (
  SELECT log_id, flight_id, list_filter([
    CASE WHEN c = 'CONGESTION_PROBABLE' THEN 'FLOW_RESEQUENCE' END,
    CASE WHEN c = 'RISK_CONGESTION' THEN 'FLOW_GATES' END,
    CASE WHEN late_inbound_flag = 1 OR short_turnaround_flag = 1 THEN 'ROTATION' END,
    CASE WHEN additional_taxiout > 5 THEN 'TAXI_OUT' END,
    CASE WHEN Distance > 1500 AND d IN ('RISK_DISRUPTION', 'HIGH_DISRUPTION') THEN 'PASSENGERS' END,
    CASE WHEN DelayRiskIndex > 0.7 AND d = 'HIGH_DISRUPTION' THEN 'COST' END,
    CASE WHEN wx_risk_score > 0.6 OR wx_route_delay_rate > 0.5 THEN 'WEATHER' END,
    CASE WHEN d = 'HIGH_DISRUPTION' THEN 'ESCALATE' END,
    CASE WHEN d = 'RISK_DISRUPTION' AND c IN ('RISK_CONGESTION', 'CONGESTION_PROBABLE') THEN 'WATCH' END
  ], lambda x: x IS NOT NULL) AS f
  FROM j
),
lists AS (
  SELECT log_id, flight_id,
    list_concat(['SUMMARY'], f, CASE WHEN len(f) = 0 THEN ['ROUTINE'] ELSE [] END) AS a
  FROM fired
)
SELECT log_id, flight_id, CAST(generate_subscripts(a, 1) AS INTEGER) AS position, unnest(a) AS action FROM lists
"""

FLIGHT_ALERTS_SQL = _JOINED + """
SELECT log_id, flight_id,
  CASE WHEN d = 'HIGH_DISRUPTION' THEN 'ESCALATE' WHEN d = 'RISK_DISRUPTION' THEN 'ENHANCED_MONITORING'
       ELSE 'NORMAL' END AS alert_level,
  coalesce(airport_congestion_score > 0.7, false) AS congestion_advisory,
  coalesce(wx_risk_score > 0.6, false) AS weather_advisory
FROM j
"""
