-- Each ticker's downloads grouped into load attempts.
WITH fetches AS (
    SELECT DISTINCT fetch_id, fetched_at, tic,
        coalesce(http_status < 400 AND table_text IS NOT NULL, false) AS usable,
        http_status IS NOT DISTINCT FROM 404 AS not_found
    FROM metric_pages),
pauses AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY tic ORDER BY fetched_at) AS pause
    FROM fetches),
numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 10 MINUTES)
        OVER (PARTITION BY tic ORDER BY fetched_at) AS session_no
    FROM pauses)
SELECT tic, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches,
    count(*) FILTER (usable) AS n_usable
FROM numbered GROUP BY tic, session_no
