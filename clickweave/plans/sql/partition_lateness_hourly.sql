WITH {events},
l AS (
    SELECT kafka_partition, date_trunc('hour', broker_time) AS hour_start, event_time,
           epoch_us(broker_time) - epoch_us(event_time) AS late_us
    FROM events
)
SELECT kafka_partition, hour_start, count(*) AS messages, count(event_time) AS timed_messages,
       avg(late_us) / 1000000 AS mean_lateness_seconds, max(late_us) / 1000000 AS max_lateness_seconds,
       count(*) FILTER (WHERE late_us > 120000000) AS late_messages
FROM l GROUP BY 1, 2
