-- How often each ticker's pages were downloaded again without having changed.
WITH ordered AS (
    SELECT *, table_text = lag(table_text) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS same
    FROM (SELECT DISTINCT * FROM metric_pages
        WHERE coalesce(http_status < 400 AND table_text IS NOT NULL, false)))
SELECT tic, count(*) FILTER (same IS NULL) AS n_first, count(*) FILTER (NOT same) AS n_changed,
    count(*) FILTER (same) AS n_unchanged,
    coalesce(sum(length(table_text)) FILTER (same), 0)::BIGINT AS unchanged_chars
FROM ordered GROUP BY tic
