WITH {events}, {sessions_900}
SELECT strftime(session_start_time, '%Y-%m-%d') AS start_date, count(*) AS sessions,
       count(session_end_time) AS completed, count(session_end_time) / count(*) AS completion_rate
FROM sessions GROUP BY 1
