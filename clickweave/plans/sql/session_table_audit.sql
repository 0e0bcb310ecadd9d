WITH t AS (
    SELECT user_id, session_start_time AT TIME ZONE 'UTC' AS s, session_end_time AT TIME ZONE 'UTC' AS e,
           session_duration_seconds AS d,
           epoch_us(session_end_time) - epoch_us(session_start_time) AS us
    FROM user_sessions
),
r AS (
    SELECT *, CASE
        WHEN s IS NULL THEN 'null_start'
        WHEN e IS NULL AND d IS DISTINCT FROM 900 THEN 'timeout_duration'
        WHEN e IS NOT NULL AND e < s THEN 'end_before_start'
        WHEN e IS NOT NULL AND us > 900000000 THEN 'over_timeout'
        WHEN e IS NOT NULL AND d IS DISTINCT FROM (CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END)
             THEN 'wrong_duration' END AS rule
    FROM t
)
SELECT user_id, rule, s AS session_start_time, e AS session_end_time, d AS session_duration_seconds
FROM r WHERE rule IS NOT NULL
