WITH updates AS (
    SELECT window_start, window_end, active_user_count,
           row_number() OVER (PARTITION BY window_start ORDER BY batch_id DESC, row_seq DESC) AS age
    FROM active_user_batches WHERE window_start IS NOT NULL AND window_end IS NOT NULL
)
SELECT window_start, window_end, active_user_count FROM updates WHERE age = 1
UNION ALL
SELECT window_start, window_end, active_user_count FROM active_users
WHERE window_start NOT IN (SELECT window_start FROM updates)
