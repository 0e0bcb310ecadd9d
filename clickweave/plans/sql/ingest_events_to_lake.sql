WITH {events}
SELECT event_time, user_id, page_url, event_type, event_date FROM events
