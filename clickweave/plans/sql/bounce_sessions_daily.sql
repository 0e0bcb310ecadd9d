WITH {events}, {sessions_900},
views AS (
    SELECT user_id, event_time FROM events
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_time IS NOT NULL
),
per AS (
    SELECT s.user_id, s.session_start_time, count(v.event_time) AS page_views
    FROM sessions s LEFT JOIN views v
      ON v.user_id = s.user_id AND v.event_time >= s.session_start_time
     AND v.event_time <= coalesce(s.session_end_time, s.session_start_time + INTERVAL 900 SECOND)
    GROUP BY 1, 2
)
SELECT strftime(session_start_time, '%Y-%m-%d') AS start_date, count(*) AS sessions,
       count(*) FILTER (WHERE page_views <= 1) AS bounces, count(*) FILTER (WHERE page_views <= 1) / count(*) AS bounce_rate
FROM per GROUP BY 1
