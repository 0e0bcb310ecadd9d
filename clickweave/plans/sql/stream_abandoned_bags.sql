WITH {events}, replay AS (
    SELECT *, date_trunc('minute', broker_time) AS batch_start,
           event_type = 'page_view' AND user_id IS NOT NULL
               AND (page_url IN ('/bag', '/pay/done') OR starts_with(page_url, '/shop/item/')) AS feeds
    FROM events
),
batches AS (
    SELECT batch_start, max(event_time) FILTER (feeds) AS latest FROM replay GROUP BY batch_start
),
watermarks AS (
    SELECT batch_start,
           max(latest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark
    FROM batches
),
kept AS (
    SELECT DISTINCT user_id, event_time, page_url FROM replay JOIN watermarks USING (batch_start)
    WHERE feeds AND event_time IS NOT NULL AND NOT coalesce(event_time <= watermark, false)
),
steps AS (
    SELECT user_id, event_time, page_url, lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time, page_url) AS next_time
    FROM kept WHERE page_url IN ('/bag', '/pay/done')
),
bags AS (
    SELECT user_id, event_time AS bag_time FROM steps
    WHERE page_url = '/bag' AND coalesce(next_time > event_time + INTERVAL 30 MINUTE, true)
)
SELECT b.user_id, b.bag_time, arg_max(k.page_url, (k.event_time, k.page_url)) AS item_url
FROM bags b LEFT JOIN kept k ON k.user_id = b.user_id AND starts_with(k.page_url, '/shop/item/')
    AND k.event_time BETWEEN b.bag_time - INTERVAL 30 MINUTE AND b.bag_time
GROUP BY b.user_id, b.bag_time
