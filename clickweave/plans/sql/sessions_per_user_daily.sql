WITH {events}, {sessions_900}
SELECT user_id, strftime(session_start_time, '%Y-%m-%d') AS start_date, count(*) AS sessions,
       count(session_end_time) AS completed, count(*) FILTER (WHERE session_end_time IS NULL) AS timed_out
FROM sessions GROUP BY 1, 2
