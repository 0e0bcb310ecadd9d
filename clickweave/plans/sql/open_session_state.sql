WITH {events},
markers AS (
    SELECT user_id, event_time, CASE WHEN event_type = 'session_end' THEN 1 ELSE 0 END AS is_end
    FROM events
    WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL AND event_time IS NOT NULL
),
last_marker AS (
    SELECT user_id, event_time, is_end,
           row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, is_end DESC) AS rn
    FROM markers
)
SELECT user_id, event_time AS session_start_time, event_time + INTERVAL 900 SECOND AS deadline
FROM last_marker
WHERE rn = 1 AND is_end = 0
  AND epoch_us((SELECT max(event_time) FROM markers)) - epoch_us(event_time) <= 900000000
