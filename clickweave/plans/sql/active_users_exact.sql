WITH {events},
memberships AS (
    SELECT date_trunc('minute', event_time) - to_minutes(k) AS window_start, user_id
    FROM events, range(0, 5) AS r(k)
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT user_id) AS active_user_count
FROM memberships GROUP BY 1
