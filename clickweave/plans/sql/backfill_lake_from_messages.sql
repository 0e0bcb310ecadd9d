WITH {events}, {lake},
dates AS (SELECT DISTINCT event_date FROM events)
SELECT * FROM lake WHERE NOT EXISTS (SELECT 1 FROM dates d WHERE d.event_date IS NOT DISTINCT FROM lake.event_date)
UNION ALL
SELECT event_time, user_id, page_url, event_type, event_date FROM events
