WITH {events}, {replay}
SELECT date_trunc('hour', event_time) AS hour_start, page_url, count(*) AS view_count
FROM replay JOIN wm_page_views USING (batch_start)
WHERE event_type = 'page_view' AND event_time IS NOT NULL
  AND NOT coalesce(date_trunc('hour', event_time) + INTERVAL 1 HOUR <= prev_wm, false)
GROUP BY 1, 2
