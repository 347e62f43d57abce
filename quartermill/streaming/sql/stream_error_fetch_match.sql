-- Logged errors with the downloads that failed just before them.
WITH fetches AS (
    SELECT DISTINCT fetch_id, fetched_at, tic,
        coalesce(http_status < 400 AND table_text IS NOT NULL, false) AS usable,
        http_status IS NOT DISTINCT FROM 404 AS not_found
    FROM metric_pages)
SELECT tic_name, logged_at, count(DISTINCT fetch_id) AS n_failed,
    last(fetch_id ORDER BY fetched_at, fetch_id) AS last_fetch_id
FROM load_log JOIN fetches
    ON tic = tic_name AND fetched_at BETWEEN logged_at - INTERVAL 15 MINUTES AND logged_at
WHERE status = 'ERROR' AND NOT usable AND NOT not_found GROUP BY ALL
