"""Reference SQL (DuckDB dialect) for the weather jobs, over views named after the input tables."""

from tarmac.jobs.features_sql import PREPARED_CTES


def _d(x: float) -> str:
    return f"CAST({x} AS DOUBLE)"


_KEYS = ("temperature_2m", "wind_speed_10m", "wind_direction_10m", "precipitation", "cloud_cover", "weather_code")
_ALERT_KEYS = ("wind_speed_10m", "precipitation", "cloud_cover", "weather_code")
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_PARSED = (
    """obs AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id) AS _rn FROM weather_payloads) WHERE _rn = 1
),
p AS (SELECT obs_id, airport, observed_at, CASE WHEN json_valid(payload) THEN payload END AS doc FROM obs),
v AS (
  SELECT *, """
    + ",\n    ".join(
        f"json_type(doc, '$.current.{k}') AS t_{k}, "
        f"TRY_CAST(json_extract_string(doc, '$.current.{k}') AS DOUBLE) AS n_{k}"
        for k in _KEYS
    )
    + """
  FROM p
)"""
)

_BAD_SNAPSHOT = "doc IS NULL OR " + " OR ".join(
    f"coalesce(t_{k} = 'NULL', false) OR (t_{k} IS NOT NULL AND n_{k} IS NULL)" for k in _KEYS
)

INGEST_WEATHER_SQL = (
    "WITH " + _PARSED + f""",
s AS (
  SELECT obs_id, airport, observed_at, NOT ({_BAD_SNAPSHOT}) AS success,
    n_temperature_2m, n_wind_speed_10m * 0.539957 AS wkt, n_wind_direction_10m, n_precipitation, n_cloud_cover,
    TRY_CAST(trunc(n_weather_code) AS INTEGER) AS code
  FROM v
)
SELECT obs_id, airport, observed_at,
  CASE WHEN success THEN n_temperature_2m END AS temperature_c,
  CASE WHEN success THEN wkt ELSE {_d(8.0)} END AS wind_speed_kt,
  CASE WHEN success THEN n_wind_direction_10m END AS wind_direction_deg,
  CASE WHEN success THEN n_precipitation ELSE {_d(0.0)} END AS precipitation_mm,
  CASE WHEN success THEN n_cloud_cover END AS cloud_cover_pct,
  CASE WHEN success THEN code END AS weather_code,
  success,
  CASE WHEN success THEN least({_d(1.0)}, greatest({_d(0.0)},
    {_d(0.0)}
    + (CASE WHEN wkt IS NULL THEN {_d(0.0)} WHEN wkt <= 10 THEN {_d(0.1)} WHEN wkt <= 20 THEN {_d(0.3)} ELSE {_d(0.5)} END)
    + (CASE WHEN n_precipitation > 0 AND n_precipitation <= 1 THEN {_d(0.1)}
            WHEN n_precipitation > 1 THEN {_d(0.3)} ELSE {_d(0.0)} END)
    + (CASE WHEN n_cloud_cover > 80 THEN {_d(0.1)} ELSE {_d(0.0)} END)
    + (CASE WHEN code >= 80 OR code IN (61, 63, 65, 71, 73, 75) THEN {_d(0.3)} ELSE {_d(0.0)} END)))
  ELSE {_d(0.3)} END AS wx_risk_score_runtime
FROM s
"""
)

WEATHER_DESCRIPTION_SQL = (
    "WITH " + _PARSED + """,
c AS (
  SELECT obs_id, doc IS NULL OR coalesce(t_weather_code = 'NULL', false) AS unavailable,
    CASE WHEN doc IS NULL OR coalesce(t_weather_code = 'NULL', false) THEN NULL
         WHEN t_weather_code IS NULL THEN 0
         ELSE TRY_CAST(trunc(n_weather_code) AS INTEGER) END AS weather_code
  FROM v
)
SELECT c.obs_id, c.weather_code,
  CASE WHEN c.unavailable THEN 'Unavailable' WHEN w.description IS NULL THEN 'Unknown' ELSE w.description END
    AS description
FROM c LEFT JOIN weather_codes w ON c.weather_code = w.code
"""
)

_BAD_ALERT = "doc IS NULL OR " + " OR ".join(
    f"(t_{k} IS NOT NULL AND t_{k} NOT IN {_NUMBER_TYPES})" for k in _ALERT_KEYS
)

WEATHER_ALERTS_SQL = (
    "WITH " + _PARSED + f""",
a AS (
  SELECT obs_id, airport, observed_at, NOT ({_BAD_ALERT}) AS success,
    coalesce(n_wind_speed_10m, {_d(0.0)}) * 0.539957 AS wkt,
    coalesce(n_precipitation, {_d(0.0)}) AS pr, coalesce(n_cloud_cover, {_d(0.0)}) AS cc,
    coalesce(TRY_CAST(trunc(n_weather_code) AS INTEGER), 0) AS wcode
  FROM v
),
sc AS (
  SELECT a.*, w.description AS d,
    least({_d(1.0)}, {_d(0.0)}
      + (CASE WHEN wkt > 20 THEN {_d(0.4)} WHEN wkt > 10 THEN {_d(0.2)} ELSE {_d(0.0)} END)
      + (CASE WHEN pr > 1 THEN {_d(0.3)} WHEN pr > 0 THEN {_d(0.1)} ELSE {_d(0.0)} END)
      + (CASE WHEN cc > 80 THEN {_d(0.1)} ELSE {_d(0.0)} END)
      + (CASE WHEN wcode >= 80 OR wcode IN (61, 63, 65, 71, 73, 75) THEN {_d(0.3)} ELSE {_d(0.0)} END)) AS s
  FROM a LEFT JOIN weather_codes w ON a.wcode = w.code
)
SELECT obs_id, airport, observed_at,
  CASE WHEN success THEN wkt END AS wind_speed_kt,
  CASE WHEN NOT success THEN 'Unavailable' WHEN d IS NULL THEN 'Unknown' ELSE d END AS description,
  CASE WHEN success THEN s ELSE {_d(0.3)} END AS score,
  CASE WHEN NOT success THEN NULL WHEN s > 0.6 THEN 'High' WHEN s > 0.3 THEN 'Moderate' ELSE 'Low' END AS level,
  success
FROM sc
"""
)

LATEST_WEATHER_BY_AIRPORT_SQL = (
    "WITH snap AS (" + INGEST_WEATHER_SQL + """)
SELECT airport, obs_id, observed_at, wind_speed_kt, precipitation_mm, cloud_cover_pct, weather_code,
  wx_risk_score_runtime
FROM (SELECT *, row_number() OVER (PARTITION BY airport ORDER BY observed_at DESC, obs_id DESC) AS rn
      FROM snap WHERE success AND observed_at IS NOT NULL)
WHERE rn = 1
"""
)

FLIGHT_WEATHER_ASOF_SQL = (
    "WITH " + PREPARED_CTES + ", snap AS (" + INGEST_WEATHER_SQL + """),
best AS (
  SELECT airport, observed_at, max(obs_id) AS obs_id, arg_max(wx_risk_score_runtime, obs_id) AS score
  FROM snap WHERE success AND observed_at IS NOT NULL GROUP BY airport, observed_at
),
f AS (
  SELECT flight_id, Origin,
    CAST(CAST(flight_date AS TIMESTAMP) + to_hours(CAST(DepTime // 100 AS BIGINT))
         + to_minutes(CAST(DepTime % 100 AS BIGINT)) AS TIMESTAMPTZ) AS dep_ts
  FROM cal
)
SELECT f.flight_id, b.obs_id, b.observed_at, b.score AS wx_risk_score_runtime
FROM f ASOF LEFT JOIN best b ON f.Origin = b.airport AND f.dep_ts >= b.observed_at
"""
)

HOURLY_ALERT_COUNTS_SQL = (
    "WITH al AS (" + WEATHER_ALERTS_SQL + """)
SELECT airport, time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start, count(*) AS n_obs,
  count(*) FILTER (WHERE NOT success) AS n_failed, count(*) FILTER (WHERE level = 'High') AS n_high
FROM al WHERE observed_at IS NOT NULL GROUP BY airport, window_start
"""
)

STREAM_WEATHER_RISK_SQL = (
    "SELECT obs_id, airport, observed_at, success, wx_risk_score_runtime FROM (" + INGEST_WEATHER_SQL + ")"
)
