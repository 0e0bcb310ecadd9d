WITH {events},
v AS (SELECT user_id, event_date, page_url, event_time FROM events
      WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_date IS NOT NULL AND page_url IS NOT NULL),
s1 AS (SELECT user_id, event_date, min(event_time) AS t1 FROM v WHERE starts_with(page_url, '/shop/item/') GROUP BY 1, 2),
s2 AS (SELECT s1.*, (SELECT min(event_time) FROM v WHERE v.user_id = s1.user_id AND v.event_date = s1.event_date
                     AND v.page_url = '/bag' AND v.event_time >= s1.t1) AS t2 FROM s1),
s3 AS (SELECT s2.*, (SELECT min(event_time) FROM v WHERE v.user_id = s2.user_id AND v.event_date = s2.event_date
                     AND v.page_url = '/pay' AND v.event_time >= s2.t2) AS t3 FROM s2),
s4 AS (SELECT s3.*, (SELECT min(event_time) FROM v WHERE v.user_id = s3.user_id AND v.event_date = s3.event_date
                     AND v.page_url = '/pay/done' AND v.event_time >= s3.t3) AS t4 FROM s3)
SELECT event_date, count(*) AS item_users, count(t2) AS bag_users, count(t3) AS pay_users, count(t4) AS done_users
FROM s4 GROUP BY 1
