WITH {events}, {sessions_900},
views AS (
    SELECT user_id, event_time FROM events
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT s.user_id, s.session_start_time, s.session_end_time IS NOT NULL AS completed, count(v.event_time) AS page_views
FROM sessions s LEFT JOIN views v
  ON v.user_id = s.user_id AND v.event_time >= s.session_start_time
 AND v.event_time <= coalesce(s.session_end_time, s.session_start_time + INTERVAL 900 SECOND)
GROUP BY 1, 2, 3
