-- Usable, absent and failed downloads in sliding hours.
WITH fetches AS (
    SELECT DISTINCT fetch_id, fetched_at, tic,
        coalesce(http_status < 400 AND table_text IS NOT NULL, false) AS usable,
        http_status IS NOT DISTINCT FROM 404 AS not_found
    FROM metric_pages)
SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(back) AS window_start,
    count(*) AS n_fetches, count(*) FILTER (usable) AS n_usable,
    count(*) FILTER (not_found) AS n_not_found, count(*) FILTER (NOT usable AND NOT not_found) AS n_failed
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM fetches) GROUP BY ALL
