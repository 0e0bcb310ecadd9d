WITH {events}, {lake},
both_sources AS (
    SELECT user_id, event_time FROM lake UNION ALL SELECT user_id, event_time FROM events
),
active AS (
    SELECT DISTINCT user_id, time_bucket(INTERVAL 1 WEEK, event_time)::DATE AS week
    FROM both_sources WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY 1)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_week, strftime(week, '%Y-%m-%d') AS activity_week, count(*) AS active_users
FROM active JOIN cohorts USING (user_id) GROUP BY 1, 2
