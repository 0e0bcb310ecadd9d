WITH {lake},
recount AS (
    SELECT date_trunc('minute', event_time) AS window_start, page_url, count(*) AS view_count FROM lake
    WHERE event_type = 'page_view' AND event_time IS NOT NULL AND page_url IS NOT NULL
      AND date_trunc('minute', event_time) >= TIMESTAMP '2024-03-02 00:00:00'
      AND date_trunc('minute', event_time) < TIMESTAMP '2024-03-04 00:00:00'
    GROUP BY 1, 2
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, page_url, view_count
FROM page_view_counts
WHERE NOT (window_start AT TIME ZONE 'UTC' >= TIMESTAMP '2024-03-02 00:00:00'
           AND window_start AT TIME ZONE 'UTC' < TIMESTAMP '2024-03-04 00:00:00')
UNION ALL
SELECT window_start, window_start + INTERVAL 1 MINUTE, page_url, view_count FROM recount
