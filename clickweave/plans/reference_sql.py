"""Reference SQL (DuckDB dialect) that states what several jobs return.

The SQL runs over the same Parquet tables registered as views under their
names and is used to check the Spark jobs.  Shared fragments are written once
here and substituted into the per-query files in ``sql/``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Well-formed UTF-8 sequences written as upper-case hex (one to four bytes).
UTF8_SEQUENCE_HEX = ("'[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
                     "|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
                     "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[123][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
                     "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]'")

# Messages decoded into events (invalid UTF-8 bytes become U+FFFD, hex EFBFBD): invalid UTF-8 or anything but a JSON object
# gives null fields; event_time must be ISO-8601 with an optional fraction of up
# to six digits and an optional zone, and is read as UTC.
PARSED_EVENTS = r"""
msg_text AS (
    SELECT m.*,
        CASE WHEN msg_value IS NOT NULL THEN coalesce(try(decode(msg_value)), decode(unhex(replace(replace(
            regexp_replace(regexp_replace(hex(msg_value), '(' || {utf8_sequence} || ')|([0-9A-F]{{2}})', '<\1>\2', 'g'),
                           '<>[0-9A-F]{{2}}', 'EFBFBD', 'g'), '<', ''), '>', ''))))
        END AS txt
    FROM activity_messages m
),
msg_fields AS (
    SELECT *,
        coalesce(try(json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'), false) AS is_object
    FROM msg_text
),
msg_values AS (
    SELECT *,
        CASE WHEN is_object THEN json_extract_string(txt, '$.event_time') END AS time_text,
        CASE WHEN is_object THEN json_extract_string(txt, '$.user_id') END AS user_id,
        CASE WHEN is_object THEN json_extract_string(txt, '$.page_url') END AS page_url,
        CASE WHEN is_object THEN json_extract_string(txt, '$.event_type') END AS event_type
    FROM msg_fields
),
parsed AS (
    SELECT * EXCLUDE (time_text),
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_cast(CASE WHEN regexp_matches(time_text, '(Z|[+-]\d{2}:\d{2})$') THEN time_text
                                ELSE time_text || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS event_time
    FROM msg_values
),
events AS (
    SELECT event_time, user_id, page_url, event_type, strftime(event_time, '%Y-%m-%d') AS event_date,
           broker_time AT TIME ZONE 'UTC' AS broker_time, is_object, kafka_partition, kafka_offset
    FROM parsed
)
"""

PARSED_EVENTS = PARSED_EVENTS.replace("{utf8_sequence}", UTF8_SEQUENCE_HEX).replace("{{2}}", "{2}")

# The event lake with its times as UTC wall-clock values.
LAKE = r"""
lake AS (
    SELECT event_time AT TIME ZONE 'UTC' AS event_time, user_id, page_url, event_type, event_date
    FROM lake_events
)
"""

# Sessions under the marker rules with a timeout of {timeout} seconds
# (starts before ends on ties; a start followed by a start within the timeout gives nothing).
SESSIONS = r"""
markers AS (
    SELECT user_id, event_time, CASE WHEN event_type = 'session_end' THEN 1 ELSE 0 END AS is_end
    FROM {source}
    WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL AND event_time IS NOT NULL
),
marker_next AS (
    SELECT *, lead(event_time) OVER w AS next_time, lead(is_end) OVER w AS next_is_end,
           epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS gap_us
    FROM markers
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, is_end)
),
sessions AS (
    SELECT user_id, event_time AS session_start_time,
        CASE WHEN next_is_end = 1 AND gap_us <= {timeout}::BIGINT * 1000000 THEN next_time END AS session_end_time,
        CASE WHEN next_is_end = 1 AND gap_us <= {timeout}::BIGINT * 1000000 THEN gap_us // 1000000
             ELSE {timeout} END::BIGINT AS session_duration_seconds
    FROM marker_next
    WHERE is_end = 0 AND NOT coalesce(next_is_end = 0 AND gap_us <= {timeout}::BIGINT * 1000000, false)
)
"""


# A replay of the topic with one micro-batch per broker-time minute, and per output the
# watermark after each batch (wm) and after the previous batch (prev_wm), 2 minutes behind
# the latest event time of the output's rows.
REPLAY = r"""
replay AS (
    SELECT *, date_trunc('minute', broker_time) AS batch_start FROM events
),
batch_max AS (
    SELECT batch_start,
           max(event_time) FILTER (WHERE event_type = 'page_view') AS mx,
           max(event_time) AS mx_all,
           max(event_time) FILTER (WHERE event_type IN ('session_start', 'session_end') AND user_id IS NOT NULL) AS mx_s
    FROM replay GROUP BY 1
),
wm_page_views AS (
    SELECT batch_start,
           max(mx) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 2 MINUTE AS wm,
           max(mx) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS prev_wm
    FROM batch_max
),
wm_all AS (
    SELECT batch_start,
           max(mx_all) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 2 MINUTE AS wm,
           max(mx_all) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS prev_wm
    FROM batch_max
),
wm_sessions AS (
    SELECT batch_start,
           max(mx_s) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 2 MINUTE AS wm,
           max(mx_s) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS prev_wm
    FROM batch_max
)
"""


def reference_sql(name: str) -> str:
    """SQL of one job with the shared fragments filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    text = text.replace("{sessions_900}", SESSIONS.format(source="events", timeout=900))
    text = text.replace("{sessions_86400}", SESSIONS.format(source="events", timeout=86400))
    text = text.replace("{lake_sessions_900}", SESSIONS.format(source="lake", timeout=900))
    text = text.replace("{kept_sessions_900}", SESSIONS.format(source="kept_markers", timeout=900))
    text = text.replace("{replay}", REPLAY)
    text = text.replace("{events}", PARSED_EVENTS).replace("{lake}", LAKE)
    return text.strip() + "\n"
