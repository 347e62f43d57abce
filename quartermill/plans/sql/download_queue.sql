-- The pages to download before the next history pass: missing, failed, malformed or outdated ones.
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
    FROM request_quarters),
tables AS (
    SELECT *, replace(table_text, 'Wall St.', 'Wall_St.') AS plain,
        CASE WHEN plain = '' THEN []
        ELSE regexp_split_to_array(regexp_replace(plain, '\r?\n$', ''), '\r?\n') END AS ls,
        string_split(ls[1], ' F')[2:] AS labels,
        list_transform(ls[3:len(ls) - 1], lambda l : string_split(l, ' ')) AS body,
        list_max(list_transform(body, lambda t : len(t))) AS widest
    FROM (SELECT DISTINCT * FROM metric_pages WHERE http_status < 400 AND table_text IS NOT NULL)),
verdicts AS (
    SELECT *, CASE
        WHEN coalesce(len(labels), 0) = 0 THEN 'bad_header'
        WHEN len(list_filter(labels, lambda l : NOT regexp_full_match(l, 'Q[1-4] ''[0-9][0-9]'))) > 0
            THEN 'bad_header'
        WHEN len(ls) < 4 THEN 'no_rows'
        WHEN widest > len(labels) + 1 THEN 'too_wide'
        WHEN widest < len(labels) + 1 THEN 'too_narrow'
        ELSE 'ok' END AS verdict
    FROM tables),
states AS (
    SELECT r.tic, request_no, url, max(fetched_at) AS last_fetched_at,
        last(p.fetch_id ORDER BY fetched_at, p.fetch_id)
            FILTER (coalesce(http_status < 400 AND table_text IS NOT NULL, false)) AS fetch_id,
        CASE WHEN bool_or(coalesce(http_status < 400 AND table_text IS NOT NULL, false)) THEN 'usable'
            WHEN count(p.fetch_id) = 0 THEN 'never_fetched'
            WHEN last(http_status ORDER BY fetched_at, p.fetch_id) = 404 THEN 'not_found'
            ELSE 'failed' END AS state
    FROM requests r LEFT JOIN (FROM metric_pages WHERE fetched_at < TIMESTAMP '2024-05-07') p USING (url)
    GROUP BY r.tic, request_no, url)
SELECT s.tic, request_no, s.url, CASE
    WHEN state IN ('never_fetched', 'failed') THEN state
    WHEN verdict <> 'ok' THEN verdict
    WHEN coalesce(fetched_at, last_fetched_at) < TIMESTAMP '2024-05-03' THEN 'outdated' END AS reason
FROM states s LEFT JOIN verdicts USING (fetch_id)
WHERE reason IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM load_log WHERE tic_name = s.tic AND func_nm = 'initial_load' AND status = 'OK'
        AND logged_at >= TIMESTAMP '2024-05-03')
