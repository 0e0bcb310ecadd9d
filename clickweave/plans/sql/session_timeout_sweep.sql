WITH {events},
markers AS (
    SELECT user_id, event_time, CASE WHEN event_type = 'session_end' THEN 1 ELSE 0 END AS is_end
    FROM events
    WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL AND event_time IS NOT NULL
),
nx AS (
    SELECT *, lead(is_end) OVER w AS next_is_end, epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS gap_us
    FROM markers WINDOW w AS (PARTITION BY user_id ORDER BY event_time, is_end)
),
swept AS (
    SELECT t.m AS timeout_minutes, nx.*,
           coalesce(gap_us <= t.m::BIGINT * 60000000, false) AS within
    FROM nx, (VALUES (5), (15), (30), (60), (1440)) AS t(m)
    WHERE is_end = 0
)
SELECT timeout_minutes::INTEGER AS timeout_minutes, count(*) AS sessions,
       count(*) FILTER (WHERE within AND next_is_end = 1) AS completed,
       count(*) FILTER (WHERE NOT (within AND next_is_end = 1)) AS timed_out,
       avg(gap_us // 1000000) FILTER (WHERE within AND next_is_end = 1) AS mean_completed_seconds
FROM swept WHERE NOT (within AND next_is_end = 0)
GROUP BY 1
