WITH {events}, {sessions_900},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start_time DESC) AS rn FROM sessions
)
SELECT user_id, session_start_time, session_end_time, session_duration_seconds FROM ranked WHERE rn = 1
