WITH {events}, {replay},
per AS (
    SELECT d.m AS delay_minutes, b.batch_start,
           max(b.mx) OVER (PARTITION BY d.m ORDER BY b.batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - to_minutes(d.m) AS prev_wm
    FROM batch_max b, (VALUES (0), (1), (2), (5), (10), (30)) AS d(m)
),
judged AS (
    SELECT per.delay_minutes,
           coalesce(date_trunc('minute', r.event_time) + INTERVAL 1 MINUTE <= per.prev_wm, false) AS dropped
    FROM replay r JOIN per USING (batch_start)
    WHERE r.event_type = 'page_view' AND r.event_time IS NOT NULL
)
SELECT delay_minutes::INTEGER AS delay_minutes, count(*) AS page_views, count(*) FILTER (WHERE dropped) AS dropped,
       count(*) FILTER (WHERE dropped) / count(*) AS dropped_share
FROM judged GROUP BY 1
