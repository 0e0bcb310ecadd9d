SELECT batch_id, count(*) AS rejected_rows FROM view_count_batches
WHERE window_start IS NULL OR window_end IS NULL OR page_url IS NULL
GROUP BY 1
