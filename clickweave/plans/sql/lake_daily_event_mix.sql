SELECT event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM lake_events GROUP BY 1, 2
