WITH {events}
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_count
FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2
