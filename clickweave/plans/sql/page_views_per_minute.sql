WITH {events}
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       page_url, count(*) AS view_count
FROM events
WHERE event_type = 'page_view' AND event_time IS NOT NULL
GROUP BY 1, 2, 3
