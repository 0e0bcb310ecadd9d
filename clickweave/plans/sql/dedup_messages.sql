SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_time AT TIME ZONE 'UTC' AS broker_time, msg_key, msg_value
FROM activity_messages
