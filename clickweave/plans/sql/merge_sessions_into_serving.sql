WITH {events}, {sessions_900},
latest AS (
    SELECT user_id, session_start_time, session_end_time, session_duration_seconds FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start_time DESC) AS rn FROM sessions)
    WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT user_id, session_start_time AT TIME ZONE 'UTC', session_end_time AT TIME ZONE 'UTC', session_duration_seconds
FROM user_sessions WHERE user_id NOT IN (SELECT user_id FROM latest)
