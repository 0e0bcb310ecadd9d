WITH {lake}
SELECT date_trunc('hour', event_time) AS hour_start, page_url, count(*) AS view_count
FROM lake WHERE event_type = 'page_view' AND event_time IS NOT NULL GROUP BY 1, 2
