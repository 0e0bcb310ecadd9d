WITH {lake}
SELECT event_date, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM lake GROUP BY 1
