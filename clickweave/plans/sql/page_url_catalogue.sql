WITH {events}, {lake},
views AS (
    SELECT page_url, count(*) AS views FROM (
        SELECT page_url, event_type FROM lake UNION ALL SELECT page_url, event_type FROM events)
    WHERE event_type = 'page_view' AND page_url IS NOT NULL GROUP BY 1
),
parts AS (
    SELECT *, nfc_normalize(lower(page_url)) AS url, regexp_extract(url, '^[^?]*') AS path,
        array_to_string(list_filter(string_split(substr(url, length(path) + 2), '&'), lambda part: NOT starts_with(part, 'ref=')), '&') AS query
    FROM views
)
SELECT page_url,
    CASE WHEN path LIKE '/%' AND rtrim(path, '/') = '' THEN '/' ELSE rtrim(path, '/') END || CASE WHEN query = '' THEN '' ELSE '?' || query END,
    views
FROM parts
