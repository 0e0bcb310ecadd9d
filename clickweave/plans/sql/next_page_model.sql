WITH {events},
v AS (
    SELECT user_id, event_time, page_url,
           lead(event_time) OVER w AS next_time, lead(page_url) OVER w AS next_url
    FROM events
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_time IS NOT NULL AND page_url IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, page_url COLLATE "binary")
),
t AS (
    SELECT page_url AS from_url, next_url AS to_url, count(*) AS transitions
    FROM v WHERE next_time IS NOT NULL AND epoch_us(next_time) - epoch_us(event_time) <= 1800000000
    GROUP BY 1, 2
),
p AS (
    SELECT from_url, to_url, transitions / sum(transitions) OVER (PARTITION BY from_url) AS probability,
           row_number() OVER (PARTITION BY from_url ORDER BY transitions DESC, to_url COLLATE "binary") AS rank
    FROM t
)
SELECT from_url, rank::INTEGER AS rank, to_url, probability FROM p WHERE rank <= 3
