"""Reference SQL (DuckDB dialect) for the report jobs, over views named after the input tables."""

from tarmac.jobs.features_sql import ENRICHED_CTES, PREPARED_CTES
from tarmac.jobs.weather_sql import FLIGHT_WEATHER_ASOF_SQL

_LABELLED = "WITH " + PREPARED_CTES + r""",
lab AS (
  SELECT *,
    CASE WHEN coalesce(ArrDelay, 0.0) > 45 OR coalesce(Cancelled, 0) = 1 OR coalesce(Diverted, 0) = 1
           THEN 'HIGH_DISRUPTION'
         WHEN coalesce(ArrDelay, 0.0) > 15 THEN 'RISK_DISRUPTION'
         ELSE 'NO_DISRUPTION' END AS disruption_risk
  FROM cal
)
"""


def _delays_by(key: str) -> str:
    return "WITH " + PREPARED_CTES + f"""
SELECT {key},
  round_even(avg(ArrDelay) * 10, 0) / 10 AS avg_arr_delay,
  round_even(100.0 * avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) * 10, 0) / 10 AS pct_delayed_15,
  count(ArrDelay) AS n_flights
FROM cal WHERE {key} IS NOT NULL GROUP BY {key}
ORDER BY avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) DESC, {key}
"""


DELAYS_BY_AIRLINE_SQL = _delays_by("Airline")
DELAYS_BY_CARRIER_SQL = _delays_by("UniqueCarrier")
TOP_INSIGHTS_SQL = DELAYS_BY_AIRLINE_SQL + " LIMIT 5"

DELAY_KPIS_SQL = _LABELLED + """
SELECT count(*) AS n_flights, avg(ArrDelay) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_delayed_15,
  avg(CASE WHEN disruption_risk = 'HIGH_DISRUPTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_high
FROM lab
"""

LABEL_DISTRIBUTION_SQL = "WITH " + ENRICHED_CTES + """,
long AS (
  SELECT 'disruption_risk' AS label, disruption_risk AS class FROM enriched
  UNION ALL SELECT 'congestion_risk', congestion_risk FROM enriched
)
SELECT label, class, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM long GROUP BY label, class
"""

MONTHLY_DELAY_SQL = "WITH " + PREPARED_CTES + """
SELECT Month, avg(ArrDelay) AS avg_arr_delay FROM cal WHERE Month IS NOT NULL GROUP BY Month
"""

ROUTE_HIGH_RISK_SQL = _LABELLED + """
SELECT Origin, Dest, 'HIGH_DISRUPTION' AS disruption_risk,
  count(*) FILTER (WHERE disruption_risk = 'HIGH_DISRUPTION') AS n,
  count(*) FILTER (WHERE disruption_risk = 'HIGH_DISRUPTION') / count(*) AS share
FROM lab WHERE Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY Origin, Dest HAVING count(*) FILTER (WHERE disruption_risk = 'HIGH_DISRUPTION') > 0
ORDER BY n DESC, Origin, Dest
"""

HOUR_HIGH_RISK_SQL = _LABELLED + """
SELECT DepHour, 'HIGH_DISRUPTION' AS disruption_risk,
  count(*) FILTER (WHERE disruption_risk = 'HIGH_DISRUPTION') AS n,
  count(*) FILTER (WHERE disruption_risk = 'HIGH_DISRUPTION') / count(*) AS share
FROM lab WHERE DepHour IS NOT NULL
GROUP BY DepHour HAVING count(*) FILTER (WHERE disruption_risk = 'HIGH_DISRUPTION') > 0
ORDER BY n DESC, DepHour
"""

HOURLY_RISK_PROFILE_SQL = _LABELLED + """
SELECT DepHour, avg(CASE WHEN disruption_risk = 'HIGH_DISRUPTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS Pct_High_Risk
FROM lab WHERE DepHour IS NOT NULL GROUP BY DepHour ORDER BY DepHour
"""

WEATHER_HIGH_SHARE_SQL = "WITH " + ENRICHED_CTES + """
SELECT round_even(avg(CASE WHEN wx_risk_score > 0.6 THEN 1.0 ELSE 0.0 END) * 100.0 * 10, 0) / 10 AS pct_high_weather
FROM enriched
"""

OPERATIONS_SUMMARY_SQL = "WITH " + ENRICHED_CTES + """,
busiest AS (
  SELECT DepHour FROM enriched WHERE DepHour IS NOT NULL
  GROUP BY DepHour ORDER BY count(*) DESC, DepHour LIMIT 1
)
SELECT count(*) AS n_flights, avg(TaxiOut) AS avg_taxi_out,
  (SELECT DepHour FROM busiest) AS busiest_dep_hour,
  avg(airport_congestion_score) AS avg_airport_congestion_score
FROM enriched
"""

AIRPORT_DAILY_SUMMARY_SQL = _LABELLED + """
SELECT Origin, flight_date, count(*) AS n_flights, count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
  avg(ArrDelay) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_delayed_15,
  avg(CASE WHEN disruption_risk = 'HIGH_DISRUPTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_high
FROM lab WHERE Origin IS NOT NULL AND flight_date IS NOT NULL GROUP BY Origin, flight_date
"""

_DESCRIBE_COLUMNS = (
    "taxiout_excess",
    "taxiin_excess",
    "origin_hourly_density",
    "dest_hourly_density",
    "system_congestion_score",
    "congestion_score",
)

DESCRIBE_NUMERIC_SQL = "WITH " + ENRICHED_CTES + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM enriched" for c in _DESCRIBE_COLUMNS
) + """
)
SELECT feature, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM long GROUP BY feature
"""

FEATURE_HISTOGRAM_SQL = "WITH " + ENRICHED_CTES + """,
long AS (
  SELECT 'wx_risk_score' AS feature, wx_risk_score AS x FROM enriched WHERE wx_risk_score IS NOT NULL
  UNION ALL
  SELECT 'airport_congestion_score', airport_congestion_score FROM enriched WHERE airport_congestion_score IS NOT NULL
),
r AS (SELECT feature, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0 AS w FROM long GROUP BY feature),
b AS (
  SELECT l.feature, r.lo, r.w,
    CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((l.x - r.lo) / r.w) AS BIGINT) + 1, 20) END AS INTEGER) AS bin
  FROM long l JOIN r ON l.feature = r.feature
)
SELECT feature, bin, lo + CAST(bin - 1 AS DOUBLE) * w AS bin_start, count(*) AS n FROM b GROUP BY feature, bin, lo, w
"""

FILTER_DOMAINS_SQL = "WITH " + PREPARED_CTES + """
SELECT DISTINCT dimension, value, sort_key FROM (
  SELECT 'Airline' AS dimension, Airline AS value, CAST(NULL AS INTEGER) AS sort_key FROM cal
  UNION ALL SELECT 'Dest_Airport', Dest_Airport, CAST(NULL AS INTEGER) FROM cal
  UNION ALL SELECT 'DepSlot', DepSlot, CAST(NULL AS INTEGER) FROM cal
  UNION ALL SELECT 'Month', CAST(Month AS VARCHAR), Month FROM cal
  UNION ALL SELECT 'DayOfWeek',
    CASE DayOfWeek WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday'
      WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END, DayOfWeek FROM cal
) WHERE value IS NOT NULL
"""

SLICE_FLIGHTS_SQL = "WITH " + PREPARED_CTES + """
SELECT flight_id, Airline, Dest_Airport, DepSlot, Month, DayOfWeek FROM cal
WHERE Airline = 'Aurora Skyways' AND Month = 7
"""

TOP_AIRLINES_BY_DELAY_SQL = "WITH " + PREPARED_CTES + """
SELECT Airline, avg(ArrDelay) AS ArrDelay, count(*) AS n_flights FROM cal WHERE Airline IS NOT NULL
GROUP BY Airline HAVING avg(ArrDelay) IS NOT NULL ORDER BY ArrDelay DESC, Airline LIMIT 10
"""

TOP_RISKY_DESTINATIONS_SQL = _LABELLED + """
SELECT Dest_Airport, avg(CASE WHEN disruption_risk = 'HIGH_DISRUPTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS Pct_High_Risk
FROM lab WHERE Dest_Airport IS NOT NULL GROUP BY Dest_Airport ORDER BY Pct_High_Risk DESC, Dest_Airport LIMIT 10
"""

TOP_AIRLINES_BY_VOLUME_SQL = "WITH " + PREPARED_CTES + """
SELECT Airline, count(*) AS n_flights FROM cal WHERE Airline IS NOT NULL
GROUP BY Airline ORDER BY n_flights DESC, Airline LIMIT 10
"""

TOP_CATEGORIES_SQL = "WITH " + PREPARED_CTES + """
SELECT CAST(Dest AS VARCHAR) AS value, count(*) AS n FROM cal WHERE Dest IS NOT NULL
GROUP BY Dest ORDER BY n DESC, value LIMIT 10
"""

FEATURE_PREVIEW_SQL = _LABELLED + """
SELECT flight_id, Origin, Dest, ArrDelay, disruption_risk FROM lab ORDER BY flight_id LIMIT 100
"""

LATE_INBOUND_IMPACT_SQL = "WITH " + ENRICHED_CTES + """
SELECT Origin, CAST(late_inbound_flag AS INTEGER) AS late_inbound_flag, count(*) AS n_flights,
  avg(ArrDelay) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_delayed_15,
  avg(CASE WHEN disruption_risk = 'HIGH_DISRUPTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_high
FROM enriched WHERE Origin IS NOT NULL GROUP BY Origin, late_inbound_flag
"""

CONGESTION_BY_HOUR_SQL = "WITH " + ENRICHED_CTES + """
SELECT Origin, DepHour, count(*) AS n_flights, avg(congestion_score) AS avg_congestion_score,
  avg(CASE WHEN congestion_risk = 'CONGESTION_PROBABLE' THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_probable,
  avg(CASE WHEN congestion_risk = 'RISK_CONGESTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_risk
FROM enriched WHERE Origin IS NOT NULL AND DepHour IS NOT NULL GROUP BY Origin, DepHour
"""


def _weather_at_departure() -> str:
    return _LABELLED + ", a AS (" + FLIGHT_WEATHER_ASOF_SQL + """),
w AS (
  SELECT lab.*, CASE WHEN a.wx_risk_score_runtime IS NULL THEN 'No observation'
    WHEN a.wx_risk_score_runtime > 0.6 THEN 'High' WHEN a.wx_risk_score_runtime > 0.3 THEN 'Moderate'
    ELSE 'Low' END AS weather_level
  FROM lab LEFT JOIN a ON lab.flight_id = a.flight_id
)
SELECT Origin, weather_level, count(*) AS n_flights,
  avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_delayed_15,
  avg(CASE WHEN disruption_risk = 'HIGH_DISRUPTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_high
FROM w WHERE Origin IS NOT NULL GROUP BY Origin, weather_level
"""


WEATHER_AT_DEPARTURE_OUTCOMES_SQL = _weather_at_departure()

CARRIER_MONTHLY_DELAYS_SQL = _LABELLED + """
SELECT UniqueCarrier, Month, count(*) AS n_flights, avg(ArrDelay) AS avg_arr_delay,
  avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_delayed_15,
  avg(CASE WHEN disruption_risk = 'HIGH_DISRUPTION' THEN 1.0 ELSE 0.0 END) * 100.0 AS pct_high
FROM lab WHERE UniqueCarrier IS NOT NULL AND Month IS NOT NULL GROUP BY UniqueCarrier, Month
"""

FLIGHT_LOOKUP_SQL = "WITH " + PREPARED_CTES + """
SELECT flight_id, Airline, Dest_Airport, DepHour,
  'Flight ' || CAST(flight_id AS VARCHAR) || ' - ' || coalesce(Airline, 'unknown airline') || ' to '
    || coalesce(Dest_Airport, 'unknown destination') || ' at ' || coalesce(CAST(DepHour AS VARCHAR), '?') || 'h'
    AS caption
FROM cal
"""
