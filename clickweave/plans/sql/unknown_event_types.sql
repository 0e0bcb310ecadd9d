WITH {events}
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users, min(event_time) AS first_seen
FROM events
WHERE is_object AND (event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'session_start', 'session_end'))
GROUP BY 1
