SELECT event_date, count(DISTINCT user_id) AS active_users
FROM lake_events WHERE event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
