-- Which history pages stay landed on 2024-05-09, and which go to the archive.
WITH fetches AS (
    SELECT DISTINCT *, coalesce(http_status < 400 AND table_text IS NOT NULL, false) AS usable FROM metric_pages),
judged AS (
    SELECT *, CASE
        WHEN usable AND row_number() OVER (PARTITION BY url, usable ORDER BY fetched_at DESC, fetch_id DESC) = 1
            THEN 'newest_usable'
        WHEN row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1 THEN 'newest'
        WHEN fetched_at >= TIMESTAMP '2024-05-06' THEN 'recent' END AS kept_as
    FROM fetches)
SELECT fetch_id, url, fetched_at, if(kept_as IS NULL, 'archive', 'landing') AS place, kept_as,
    length(table_text) AS n_chars
FROM judged
