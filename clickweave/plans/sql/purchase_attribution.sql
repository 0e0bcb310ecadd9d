WITH {events}, {lake},
views AS (
    SELECT DISTINCT user_id, event_time, page_url FROM (
        SELECT user_id, event_time, page_url, event_type FROM lake
        UNION ALL SELECT user_id, event_time, page_url, event_type FROM events)
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_time IS NOT NULL AND page_url IS NOT NULL
),
purchases AS (
    SELECT user_id, event_time AS paid, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
    FROM views WHERE page_url = '/pay/done'
),
items AS (
    SELECT DISTINCT p.user_id, paid, page_url
    FROM purchases p JOIN views v ON v.user_id = p.user_id AND event_time <= paid AND (before IS NULL OR event_time > before)
    WHERE page_url LIKE '/shop/item/%'
),
credits AS (
    SELECT page_url, 1.0::DOUBLE / count(*) OVER (PARTITION BY user_id, paid) AS credit FROM items
)
SELECT page_url, count(*) AS purchases, sum(credit) AS credit FROM credits GROUP BY 1
