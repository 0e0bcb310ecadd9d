WITH {events}
SELECT event_time, user_id, page_url, event_type, TIMESTAMP '2024-03-11 00:00:00' AS processing_time FROM events
