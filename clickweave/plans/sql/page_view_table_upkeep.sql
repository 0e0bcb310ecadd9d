WITH updates AS (
    SELECT batch_id, row_seq, window_start, page_url, view_count FROM view_count_batches
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND page_url IS NOT NULL
    UNION ALL SELECT NULL, NULL, window_start, page_url, view_count FROM page_view_counts
),
rounds AS (SELECT DISTINCT floor(batch_id / 60)::BIGINT AS round FROM view_count_batches),
tables AS (
    SELECT round, window_start, page_url, view_count,
           row_number() OVER (PARTITION BY round, window_start, page_url ORDER BY batch_id DESC NULLS LAST, row_seq DESC) AS age
    FROM rounds JOIN updates ON batch_id IS NULL OR batch_id < (round + 1) * 60
)
SELECT round, count(*) AS table_rows, coalesce(sum(view_count), 0)::BIGINT AS total_views FROM tables WHERE age = 1 GROUP BY round
