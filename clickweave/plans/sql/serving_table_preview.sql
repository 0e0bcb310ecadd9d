SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, page_url, view_count
FROM page_view_counts ORDER BY window_start, page_url COLLATE "binary" LIMIT 10
