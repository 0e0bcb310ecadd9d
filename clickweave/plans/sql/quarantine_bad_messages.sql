WITH {events},
r AS (
    SELECT kafka_partition, kafka_offset, broker_time AT TIME ZONE 'UTC' AS broker_time, txt AS raw_value,
        CASE
            WHEN msg_value IS NULL OR octet_length(msg_value) = 0 OR try(decode(msg_value)) IS NULL OR NOT is_object
                THEN 'not_json'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
            WHEN event_type IS NULL THEN 'no_type'
            WHEN event_type NOT IN ('page_view', 'click', 'session_start', 'session_end') THEN 'unknown_type'
            WHEN page_url IS NULL THEN 'no_url'
        END AS reason
    FROM parsed
)
SELECT * FROM r WHERE reason IS NOT NULL
