"""Reference SQL (DuckDB dialect) for the monitoring jobs, over views named after the input tables."""

from tarmac.jobs.features_sql import PREPARED_CTES

_NUMERIC = ("ArrDelay", "Distance", "TaxiOut", "TaxiIn", "NASDelay", "WeatherDelay")
_CATEGORICAL = ("Origin", "Dest", "Org_Airport", "Dest_Airport", "UniqueCarrier", "Airline")
_DECILES = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]"

_SIDED = "WITH " + PREPARED_CTES + """,
sided AS (
  SELECT *, CASE WHEN Month = 1 THEN 'ref' WHEN Month > 1 AND Month <= 12 THEN 'cur' END AS side
  FROM cal WHERE Month IS NOT NULL
),
"""


def _numeric_drift(by: str = "") -> str:
    key = f"{by}, " if by else ""
    long = "\n  UNION ALL ".join(
        f"SELECT {key}side, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM sided WHERE {c} IS NOT NULL"
        for c in _NUMERIC
    )
    names = ", ".join(f"('{c}')" for c in _NUMERIC)
    groups = (
        f"frame AS (SELECT g.{by}, n.feature FROM (SELECT DISTINCT {by} FROM cal WHERE {by} IS NOT NULL) g, "
        f"(VALUES {names}) n(feature))"
        if by
        else f"frame AS (SELECT feature FROM (VALUES {names}) n(feature))"
    )
    on = f"f.{by} = {{t}}.{by} AND " if by else ""
    return _SIDED + f"""long AS (
  {long}
),
stats AS (
  SELECT {key}side, feature, count(x) AS n, avg(x) AS m, stddev_samp(x) AS s,
    quantile_cont(x, {_DECILES}) AS q
  FROM long GROUP BY {key}side, feature
),
{groups}
SELECT {"f." + by + ", " if by else ""}f.feature,
  CASE WHEN r.n > 0 AND c.n > 0 THEN r.m END AS mean_ref,
  CASE WHEN r.n > 0 AND c.n > 0 THEN c.m END AS mean_cur,
  CASE WHEN r.n > 0 AND c.n > 0 THEN c.m - r.m END AS delta_mean,
  CASE WHEN r.n > 0 AND c.n > 0 THEN r.s END AS std_ref,
  CASE WHEN r.n > 0 AND c.n > 0 THEN c.s END AS std_cur,
  CASE WHEN r.n > 0 AND c.n > 0 THEN
    list_reduce(list_transform(range(1, 10), lambda i: abs(c.q[i] - r.q[i])), lambda a, b: a + b) / 9.0 END AS quant_diff
FROM frame f
LEFT JOIN stats r ON {on.format(t="r")}f.feature = r.feature AND r.side = 'ref'
LEFT JOIN stats c ON {on.format(t="c")}f.feature = c.feature AND c.side = 'cur'
"""


NUMERIC_DRIFT_SQL = _numeric_drift()
DRIFT_BY_ORIGIN_SQL = _numeric_drift("Origin")

_CATEGORY_LONG = "\n  UNION ALL ".join(
    f"SELECT side, '{c}' AS feature, CAST({c} AS VARCHAR) AS category FROM sided WHERE {c} IS NOT NULL"
    for c in _CATEGORICAL
)

CATEGORICAL_DRIFT_SQL = _SIDED + f"""long AS (
  {_CATEGORY_LONG}
),
counts AS (SELECT feature, side, category, count(*) AS n FROM long GROUP BY feature, side, category),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY feature, side) AS share FROM counts),
per_cat AS (
  SELECT feature, category, sum(share) FILTER (WHERE side = 'ref') AS s_ref,
    sum(share) FILTER (WHERE side = 'cur') AS s_cur
  FROM shares GROUP BY feature, category
),
per_feature AS (
  SELECT feature, sum(abs(coalesce(s_cur, 0.0) - coalesce(s_ref, 0.0))) AS l1, count(*) AS n_categories,
    count(s_ref) AS n_ref, count(s_cur) AS n_cur
  FROM per_cat GROUP BY feature
)
SELECT n.feature, CASE WHEN p.n_ref > 0 AND p.n_cur > 0 THEN p.l1 END AS l1_dist,
  coalesce(p.n_categories, 0) AS n_categories
FROM (VALUES {", ".join(f"('{c}')" for c in _CATEGORICAL)}) n(feature) LEFT JOIN per_feature p ON n.feature = p.feature
"""

DRIFT_REPORT_SQL = (
    "SELECT 'numeric' AS kind, feature, mean_ref, mean_cur, delta_mean, std_ref, std_cur, quant_diff, "
    "CAST(NULL AS DOUBLE) AS l1_dist FROM (" + NUMERIC_DRIFT_SQL + ") "
    "UNION ALL SELECT 'categorical', feature, NULL, NULL, NULL, NULL, NULL, NULL, l1_dist FROM ("
    + CATEGORICAL_DRIFT_SQL + ")"
)

_LOG = """WITH log AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id) AS _rn FROM risk_predictions
  ) WHERE _rn = 1 AND y_true IS NOT NULL
),
"""

_PER_CLASS = _LOG + """counts AS (SELECT y_true, y_pred, count(*) AS n FROM log GROUP BY y_true, y_pred),
classes AS (SELECT y_true AS label FROM counts UNION SELECT y_pred FROM counts WHERE y_pred IS NOT NULL),
per AS (
  SELECT c.label,
    coalesce(sum(k.n) FILTER (WHERE k.y_true = c.label AND k.y_pred = c.label), 0) AS tp,
    coalesce(sum(k.n) FILTER (WHERE k.y_pred = c.label), 0) AS pred_n,
    coalesce(sum(k.n) FILTER (WHERE k.y_true = c.label), 0) AS support
  FROM classes c, counts k GROUP BY c.label
),
stats AS (
  SELECT label, support,
    CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM per
),
stats2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END AS f1
  FROM stats
)
"""

CLASSIFICATION_REPORT_SQL = _PER_CLASS + """
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM stats2
UNION ALL
SELECT 'accuracy', a, a, a, n FROM (
  SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE y_true = y_pred) / count(*) END AS a,
    count(*) AS n FROM log)
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM stats2
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM stats2
"""

CONFUSION_MATRIX_SQL = _LOG + """counts AS (SELECT y_true, y_pred, count(*) AS n FROM log GROUP BY y_true, y_pred),
classes AS (
  SELECT 'HIGH_DISRUPTION' AS c UNION SELECT 'NO_DISRUPTION' UNION SELECT 'RISK_DISRUPTION'
  UNION SELECT y_true FROM counts UNION SELECT y_pred FROM counts WHERE y_pred IS NOT NULL
)
SELECT t.c AS y_true, p.c AS y_pred, CAST(coalesce(k.n, 0) AS BIGINT) AS n
FROM classes t, (SELECT c FROM classes UNION SELECT y_pred FROM counts) p
LEFT JOIN counts k ON k.y_true = t.c AND k.y_pred IS NOT DISTINCT FROM p.c
"""

RECENT_PERFORMANCE_SQL = _PER_CLASS + """
SELECT CASE WHEN n > 0 THEN a END AS accuracy, CASE WHEN n > 0 THEN (SELECT avg(f1) FROM stats2) END AS f1_macro,
  n AS n_samples
FROM (SELECT count(*) FILTER (WHERE y_true = y_pred) / count(*) AS a, count(*) AS n FROM log)
"""

DAILY_MODEL_PERFORMANCE_SQL = _LOG + """d AS (SELECT *, CAST(timezone('UTC', logged_at) AS DATE) AS day FROM log)
SELECT model_version, day, count(*) AS n_samples, avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy
FROM d WHERE model_version IS NOT NULL AND day IS NOT NULL GROUP BY model_version, day
"""

PREDICTION_LOG_STATUS_SQL = "SELECT true AS available, CAST(NULL AS VARCHAR) AS reason"

SETTLE_PREDICTIONS_SQL = "WITH " + PREPARED_CTES + """,
log AS (SELECT DISTINCT ON (log_id) * FROM risk_predictions),
outcomes AS (
  SELECT flight_id, CASE WHEN ArrDelay > 45 OR Cancelled = 1 OR Diverted = 1 THEN 'HIGH_DISRUPTION'
    WHEN ArrDelay > 15 THEN 'RISK_DISRUPTION' ELSE 'NO_DISRUPTION' END AS outcome
  FROM prep WHERE ArrDelay IS NOT NULL OR Cancelled = 1 OR Diverted = 1
)
SELECT log_id, flight_id, logged_at, model_version, y_pred, coalesce(y_true, outcome) AS y_true,
  y_true IS NULL AND outcome IS NOT NULL AS newly_settled
FROM log LEFT JOIN outcomes USING (flight_id)"""
