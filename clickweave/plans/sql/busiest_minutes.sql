WITH {events},
m AS (SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS events FROM events
      WHERE event_time IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY events DESC, minute_start))::INTEGER AS rank, minute_start, events
FROM m ORDER BY events DESC, minute_start LIMIT 20
