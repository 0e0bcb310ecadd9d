WITH {events}, {replay}
SELECT 'page_views' AS output, batch_start, wm AS watermark FROM wm_page_views
UNION ALL SELECT 'active_users', batch_start, wm FROM wm_all
UNION ALL SELECT 'sessions', batch_start, wm FROM wm_sessions
