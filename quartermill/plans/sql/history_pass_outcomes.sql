-- Run the history stage into an empty table: was each ticker skipped, loaded or failed, and why.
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
chosen AS (
    SELECT r.tic, request_no, q_shift, fetch_id, verdict FROM requests r JOIN verdicts USING (url)
    QUALIFY row_number() OVER (
        PARTITION BY r.tic, request_no ORDER BY fetched_at DESC, fetch_id DESC) = 1),
fresh AS (
    SELECT tic_name FROM load_log WHERE func_nm = 'initial_load' AND status = 'OK'
        AND logged_at >= TIMESTAMP '2024-05-03' AND tic_name IS NOT NULL),
reasons AS (
    SELECT tic, CASE WHEN tic IN (FROM fresh) THEN 'fresh' WHEN fiscal IS NULL THEN 'bad_label'
        WHEN tic NOT IN (SELECT tic FROM chosen) THEN 'no_pages'
        ELSE (SELECT arg_min(verdict, request_no) FROM chosen c WHERE c.tic = l.tic AND verdict <> 'ok')
        END AS reason
    FROM listed l)
SELECT tic, CASE WHEN reason = 'fresh' THEN 'SKIPPED' WHEN reason IS NULL THEN 'OK' ELSE 'ERROR' END
    AS outcome, reason
FROM reasons
