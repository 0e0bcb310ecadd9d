WITH ids AS (
    SELECT unnest(range(min(batch_id), max(batch_id) + 1)) AS batch_id FROM view_count_batches
),
per AS (
    SELECT batch_id, count(*) AS delivered_rows, count(DISTINCT row_seq) AS distinct_rows
    FROM view_count_batches GROUP BY 1
)
SELECT ids.batch_id, coalesce(delivered_rows, 0) AS delivered_rows, coalesce(distinct_rows, 0) AS distinct_rows,
       coalesce(delivered_rows, 0) > coalesce(distinct_rows, 0) AS redelivered, coalesce(delivered_rows, 0) = 0 AS empty
FROM ids LEFT JOIN per USING (batch_id)
