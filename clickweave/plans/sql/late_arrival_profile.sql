WITH {events},
b AS (
    SELECT date_trunc('hour', broker_time) AS hour_start,
        CASE WHEN event_time IS NULL THEN 'no_time'
             WHEN epoch_us(broker_time) - epoch_us(event_time) < 0 THEN 'ahead'
             WHEN epoch_us(broker_time) - epoch_us(event_time) < 120000000 THEN 'under_2m'
             WHEN epoch_us(broker_time) - epoch_us(event_time) < 300000000 THEN '2m_to_5m'
             WHEN epoch_us(broker_time) - epoch_us(event_time) < 3600000000 THEN '5m_to_1h'
             ELSE 'over_1h' END AS bucket
    FROM events
)
SELECT hour_start, bucket, count(*) AS messages FROM b GROUP BY 1, 2
