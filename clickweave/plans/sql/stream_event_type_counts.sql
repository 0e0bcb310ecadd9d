WITH {events}, {replay}
SELECT date_trunc('minute', event_time) AS window_start, event_type, count(*) AS event_count
FROM replay JOIN wm_all USING (batch_start)
WHERE event_time IS NOT NULL AND NOT coalesce(date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= prev_wm, false)
GROUP BY 1, 2
