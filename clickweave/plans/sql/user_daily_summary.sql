WITH {events}
SELECT user_id, event_date, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'session_start') AS starts,
       count(*) FILTER (WHERE event_type = 'session_end') AS ends,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM events WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
