WITH tables AS (
    SELECT 'lake_events' AS table_name, event_date, user_id FROM lake_events
    UNION ALL SELECT 'user_sessions', NULL, user_id FROM user_sessions
),
judged AS (
    SELECT *, coalesce(lower(trim(user_id, ' ' || chr(9))) IN ('user_3', 'user_7'), false) AS goes FROM tables
)
SELECT table_name, event_date, count(*) FILTER (goes) AS removed_rows, count(*) FILTER (NOT goes) AS kept_rows
FROM judged GROUP BY table_name, event_date
