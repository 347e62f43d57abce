-- Which planned pages are usable, absent at the source, failed or never fetched.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
listed AS (SELECT * FROM first_lines WHERE snapshot_date = DATE '2024-05-06'),
request_quarters AS (
    SELECT tic, q_shift, n, fiscal - 6 - 12 * (n // 2) AS q,
        CASE n % 2 WHEN 0 THEN 'eps' ELSE 'revenue' END AS metric_name
    FROM (SELECT *, unnest(range(12)) AS n FROM listed WHERE fiscal IS NOT NULL)),
requests AS (
    SELECT tic, (n + 1)::INT AS request_no, q_shift,
        printf('%04dQ%d', q // 4, q % 4 + 1) AS page_qrt, metric_name,
        'https://estimates.example/' || tic || '/fq' || (q % 4 + 1) || '-' || (q // 4)
            || '?metric_name=' || metric_name || '&chart=table' AS url
    FROM request_quarters)
SELECT r.tic, request_no, url, count(DISTINCT p.fetch_id) AS n_fetches,
    last(p.fetch_id ORDER BY fetched_at, p.fetch_id)
        FILTER (coalesce(http_status < 400 AND table_text IS NOT NULL, false)) AS fetch_id,
    CASE WHEN bool_or(coalesce(http_status < 400 AND table_text IS NOT NULL, false)) THEN 'usable'
        WHEN count(p.fetch_id) = 0 THEN 'never_fetched'
        WHEN last(http_status ORDER BY fetched_at, p.fetch_id) = 404 THEN 'not_found'
        ELSE 'failed' END AS state
FROM requests r LEFT JOIN metric_pages p USING (url) GROUP BY r.tic, request_no, url
