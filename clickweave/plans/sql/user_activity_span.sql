WITH {events}, {lake},
both_sources AS (
    SELECT user_id, event_time, true AS from_lake FROM lake
    UNION ALL SELECT user_id, event_time, false FROM events
)
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days, count(*) AS events, bool_or(from_lake) AS in_lake
FROM both_sources WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
