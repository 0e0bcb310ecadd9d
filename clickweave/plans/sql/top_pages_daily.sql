WITH {events},
counts AS (
    SELECT event_date, page_url, count(*) AS view_count FROM events
    WHERE event_type = 'page_view' AND event_date IS NOT NULL AND page_url IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY view_count DESC, page_url COLLATE "binary") AS rank
    FROM counts
)
SELECT event_date, rank::INTEGER AS rank, page_url, view_count FROM ranked WHERE rank <= 10
