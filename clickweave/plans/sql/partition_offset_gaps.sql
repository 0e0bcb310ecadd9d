SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset) AS messages,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       min(broker_time) AT TIME ZONE 'UTC' AS first_broker_time, max(broker_time) AT TIME ZONE 'UTC' AS last_broker_time
FROM activity_messages GROUP BY 1, 2
