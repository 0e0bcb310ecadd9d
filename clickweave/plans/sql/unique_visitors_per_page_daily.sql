WITH {events}
SELECT event_date, page_url, count(DISTINCT user_id) AS visitors, count(*) AS views
FROM events
WHERE event_type = 'page_view' AND event_date IS NOT NULL AND page_url IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
