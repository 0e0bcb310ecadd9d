WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_time AT TIME ZONE 'UTC' AS broker_time, msg_value
           FROM activity_messages),
r AS (SELECT *, CASE WHEN msg_value IS NULL THEN false
                     ELSE row_number() OVER (PARTITION BY msg_value ORDER BY broker_time, kafka_partition, kafka_offset) > 1
                END AS is_retry FROM m),
per AS (SELECT strftime(broker_time, '%Y-%m-%d') AS broker_date, count(*) AS messages,
               count(*) FILTER (WHERE is_retry) AS retries FROM r GROUP BY 1),
delivered AS (SELECT strftime(broker_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS broker_date, count(*) AS delivered
              FROM activity_messages GROUP BY 1)
SELECT broker_date, delivered, messages, delivered - messages AS repeated_rows, retries
FROM delivered JOIN per USING (broker_date)
