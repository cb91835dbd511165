"""Reference SQL (DuckDB dialect) for the conversation jobs."""

_TURNS = """WITH turns AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY conv_id, turn) AS _rn FROM ops_chat) WHERE _rn = 1
  AND role IN ('user', 'assistant')
)
"""

CONVERSATION_STATS_SQL = _TURNS + """
SELECT conv_id, count(*) AS n_messages, count(*) FILTER (WHERE role = 'user') AS n_user,
  count(*) FILTER (WHERE role = 'assistant') AS n_assistant
FROM turns GROUP BY conv_id
"""

CONVERSATION_TRANSCRIPTS_SQL = _TURNS + """
SELECT conv_id, string_agg(
  CASE WHEN role = 'user' THEN '👤 You' ELSE '🤖 Assistant' END || ':' || chr(10) || coalesce(content, '')
    || chr(10) || chr(10) || repeat('=', 50) || chr(10) || chr(10), '' ORDER BY turn) AS transcript
FROM turns GROUP BY conv_id
"""
