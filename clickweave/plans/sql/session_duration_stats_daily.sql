WITH {events}, {sessions_900}
SELECT strftime(session_start_time, '%Y-%m-%d') AS start_date, count(*) AS sessions,
       avg(session_duration_seconds) AS mean_seconds, min(session_duration_seconds) AS min_seconds,
       quantile_disc(session_duration_seconds, 0.5) AS median_seconds, max(session_duration_seconds) AS max_seconds
FROM sessions WHERE session_end_time IS NOT NULL GROUP BY 1
