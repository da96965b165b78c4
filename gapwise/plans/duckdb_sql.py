"""DuckDB statements that state what some jobs return, used to check them.

Each statement reads the input tables as views named after them
(``typed_events``, ``stored_sessions``, ``session_deliveries``) and returns
the rows the matching job returns.  Sessions follow the plain definition:
order a user's events by time, start a new session where the step from the
previous event exceeds the gap, and count each session's rows.
"""

# Typed-feed sessions (5 s gap) of the rows the results table accepts.
TYPED_FEED_SESSIONS = """
WITH valid AS (
  SELECT user_id, timestamp_ms AS ms FROM typed_events
  WHERE user_id IS NOT NULL AND length(user_id) <= 255 AND timestamp_ms IS NOT NULL
    AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
), flagged AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) <= 5000
                 THEN 0 ELSE 1 END AS is_new
  FROM valid
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY ms
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM flagged
)
SELECT user_id, count(*) AS total_clicks, make_timestamp(min(ms) * 1000) AS session_start_time
FROM numbered GROUP BY user_id, seq
"""

# Typed-feed sessions (5 s gap, null ids one group) that the results table
# would refuse, one row per broken rule.
TYPED_FEED_VIOLATIONS = """
WITH usable AS (
  SELECT user_id, timestamp_ms AS ms FROM typed_events
  WHERE timestamp_ms IS NOT NULL AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
), flagged AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) <= 5000
                 THEN 0 ELSE 1 END AS is_new
  FROM usable
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY ms
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM flagged
), candidates AS (
  SELECT user_id, make_timestamp(min(ms) * 1000) AS session_start_time, count(*) AS total_clicks
  FROM numbered GROUP BY user_id, seq
), keyed AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, session_start_time) AS same_key FROM candidates
)
SELECT user_id, session_start_time, total_clicks, 'null_user_id' AS violation FROM keyed WHERE user_id IS NULL
UNION ALL
SELECT user_id, session_start_time, total_clicks, 'user_id_too_long' FROM keyed WHERE length(user_id) > 255
UNION ALL
SELECT user_id, session_start_time, total_clicks, 'null_start' FROM keyed WHERE session_start_time IS NULL
UNION ALL
SELECT user_id, session_start_time, total_clicks, 'duplicate_key' FROM keyed WHERE same_key > 1
"""

# Stored results read back unchanged.
STORED_RESULTS = """
SELECT user_id, total_clicks, session_start_time FROM stored_sessions
"""

# Stored results after applying deliveries: each delivered key takes its last
# delivery's count; ids over 255 characters are refused.
DELIVERIES_APPLIED = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_start_time
                               ORDER BY batch_id DESC, delivery_id DESC) AS rn
  FROM session_deliveries
), latest AS (
  SELECT user_id, total_clicks, session_start_time FROM ranked
  WHERE rn = 1 AND length(user_id) <= 255
)
SELECT s.user_id, s.total_clicks, s.session_start_time FROM stored_sessions s
WHERE NOT EXISTS (SELECT 1 FROM latest l
                  WHERE l.user_id = s.user_id AND l.session_start_time = s.session_start_time)
UNION ALL
SELECT user_id, total_clicks, session_start_time FROM latest
"""

# Typed events encoded as keyed records: key user id, value user,ms,url.
ENCODED_TYPED_EVENTS = """
SELECT encode(user_id) AS key,
       encode(user_id || ',' || CAST(timestamp_ms AS VARCHAR) || ',' || coalesce(url, '')) AS value
FROM typed_events
WHERE user_id IS NOT NULL AND timestamp_ms IS NOT NULL
"""
