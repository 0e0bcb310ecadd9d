SELECT batch_id, row_seq,
       CASE WHEN window_start IS NULL THEN 'null_window_start'
            WHEN window_end IS NULL THEN 'null_window_end'
            ELSE 'null_page_url' END AS reason
FROM view_count_batches
WHERE window_start IS NULL OR window_end IS NULL OR page_url IS NULL
