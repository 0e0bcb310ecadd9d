SELECT DISTINCT event_time, user_id, page_url, event_type, event_date FROM lake_events WHERE event_time IS NOT NULL
UNION ALL
SELECT event_time, user_id, page_url, event_type, event_date FROM lake_events WHERE event_time IS NULL
