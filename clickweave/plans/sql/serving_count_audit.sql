WITH {lake},
recount AS (
    SELECT date_trunc('minute', event_time) AS window_start, page_url, count(*) AS lake_count FROM lake
    WHERE event_type = 'page_view' AND event_time IS NOT NULL AND page_url IS NOT NULL
      AND date_trunc('minute', event_time) >= TIMESTAMP '2024-03-02 00:00:00'
      AND date_trunc('minute', event_time) < TIMESTAMP '2024-03-04 00:00:00'
    GROUP BY 1, 2
),
served AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, page_url, view_count AS served_count FROM page_view_counts
    WHERE window_start AT TIME ZONE 'UTC' >= TIMESTAMP '2024-03-02 00:00:00'
      AND window_start AT TIME ZONE 'UTC' < TIMESTAMP '2024-03-04 00:00:00'
)
SELECT window_start, page_url, served_count, coalesce(lake_count, 0) AS lake_count
FROM served FULL OUTER JOIN recount USING (window_start, page_url)
WHERE served_count IS NULL OR served_count <> coalesce(lake_count, 0)
