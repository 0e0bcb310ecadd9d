WITH accepted AS (
    SELECT DISTINCT * FROM view_count_batches
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND page_url IS NOT NULL
),
last_update AS (
    SELECT window_start, window_end, page_url, view_count FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start, page_url ORDER BY batch_id DESC, row_seq DESC) AS rn
        FROM accepted) WHERE rn = 1
),
untouched AS (
    SELECT t.* FROM page_view_counts t ANTI JOIN last_update u USING (window_start, page_url)
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, page_url, view_count
FROM (SELECT window_start, window_end, page_url, view_count FROM untouched
      UNION ALL SELECT window_start, window_end, page_url, view_count FROM last_update)
