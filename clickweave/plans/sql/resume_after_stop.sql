WITH {events}, {replay},
counted AS (
    SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           page_url, count(*) AS view_count
    FROM replay JOIN wm_page_views USING (batch_start)
    WHERE event_type = 'page_view' AND event_time IS NOT NULL
      AND NOT coalesce(date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= prev_wm, false)
    GROUP BY 1, 2, 3
),
accepted AS (SELECT * FROM counted WHERE page_url IS NOT NULL),
base AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, page_url, view_count
    FROM page_view_counts
)
SELECT * FROM base ANTI JOIN accepted USING (window_start, page_url)
UNION ALL SELECT * FROM accepted
