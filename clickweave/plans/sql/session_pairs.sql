WITH {events},
markers AS (
    SELECT user_id, event_time, CASE WHEN event_type = 'session_end' THEN 1 ELSE 0 END AS is_end
    FROM events
    WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL AND event_time IS NOT NULL
),
marker_next AS (
    SELECT *, lead(event_time) OVER w AS next_time, lead(is_end) OVER w AS next_is_end
    FROM markers WINDOW w AS (PARTITION BY user_id ORDER BY event_time, is_end)
)
SELECT user_id, event_time AS session_start_time, next_time AS session_end_time,
       ((epoch_us(next_time) - epoch_us(event_time)) // 1000000)::BIGINT AS session_duration_seconds
FROM marker_next WHERE is_end = 0 AND next_is_end = 1
