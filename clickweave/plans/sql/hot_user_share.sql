WITH {events},
per AS (SELECT event_date, user_id, count(*) AS n FROM events
        WHERE event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY event_date) AS total,
           row_number() OVER (PARTITION BY event_date ORDER BY n DESC, user_id COLLATE "binary") AS rn FROM per)
SELECT event_date, total::BIGINT AS events, user_id AS top_user, n AS top_events, n / total AS top_share
FROM ranked WHERE rn = 1
