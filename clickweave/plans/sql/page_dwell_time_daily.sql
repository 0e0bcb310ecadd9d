WITH {events},
v AS (
    SELECT event_date, page_url, event_time, lead(event_time) OVER w AS next_time
    FROM events
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_time IS NOT NULL AND page_url IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, page_url COLLATE "binary")
),
d AS (
    SELECT event_date, page_url, (epoch_us(next_time) - epoch_us(event_time)) // 1000000 AS dwell
    FROM v WHERE next_time IS NOT NULL AND epoch_us(next_time) - epoch_us(event_time) <= 1800000000
)
SELECT event_date, page_url, count(*) AS views, avg(dwell) AS mean_dwell_seconds,
       quantile_disc(dwell, 0.5)::BIGINT AS median_dwell_seconds, max(dwell)::BIGINT AS max_dwell_seconds
FROM d GROUP BY 1, 2
