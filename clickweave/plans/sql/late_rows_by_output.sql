WITH {events}, {replay},
pv AS (
    SELECT 'page_views' AS output, kafka_partition, kafka_offset, event_time, NULL::TIMESTAMP AS window_start
    FROM replay JOIN wm_page_views USING (batch_start)
    WHERE event_type = 'page_view' AND event_time IS NOT NULL
      AND coalesce(date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= prev_wm, false)
),
au AS (
    SELECT 'active_users' AS output, kafka_partition, kafka_offset, event_time,
           date_trunc('minute', event_time) - to_minutes(k) AS window_start
    FROM replay JOIN wm_all USING (batch_start), range(0, 5) AS r(k)
    WHERE event_time IS NOT NULL
      AND coalesce(date_trunc('minute', event_time) - to_minutes(k) + INTERVAL 5 MINUTE <= prev_wm, false)
),
se AS (
    SELECT 'sessions' AS output, kafka_partition, kafka_offset, event_time, NULL::TIMESTAMP AS window_start
    FROM replay JOIN wm_sessions USING (batch_start)
    WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL AND event_time IS NOT NULL
      AND coalesce(event_time <= prev_wm, false)
)
SELECT * FROM pv UNION ALL SELECT * FROM au UNION ALL SELECT * FROM se
