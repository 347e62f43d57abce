-- Build and store the whole history of a day's tickers from the landed pages.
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
body_lines AS (
    SELECT fetch_id, fetched_at, tic, string_split(ls[1], ' ')[1] AS metric, labels,
        unnest(body) AS tokens, (generate_subscripts(body, 1) + 2)::INT AS line_no
    FROM verdicts WHERE verdict = 'ok'),
bases AS (
    SELECT *, CASE WHEN line_no = 3 OR tokens[1] NOT IN ('Mean', 'High', 'Low') THEN tokens[1] END AS base
    FROM body_lines),
sourced AS (
    SELECT *, coalesce(base, left(last_value(base IGNORE NULLS) OVER (
        PARTITION BY fetch_id ORDER BY line_no), 1) || '_' || lower(tokens[1])) AS source
    FROM bases),
cells AS (
    SELECT fetch_id, fetched_at, line_no, col_no, tic, metric, source,
        '20' || labels[col_no][5:6] || labels[col_no][1:2] AS qrt,
        tokens[col_no + 1] AS token,
        CASE WHEN isfinite(TRY_CAST(replace(token, ',', '') AS DOUBLE))
            AND regexp_full_match(replace(token, ',', ''),
                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(token, ',', '') AS DOUBLE) END AS value
    FROM (SELECT *, generate_subscripts(labels, 1)::INT AS col_no FROM sourced)),
chosen AS (
    SELECT r.tic, request_no, q_shift, fetch_id, verdict FROM requests r JOIN verdicts USING (url)
    QUALIFY row_number() OVER (
        PARTITION BY r.tic, request_no ORDER BY fetched_at DESC, fetch_id DESC) = 1),
competing AS (
    SELECT p.tic, request_no, q_shift, line_no, col_no, metric, source, qrt, value
    FROM chosen p JOIN cells USING (fetch_id)
    WHERE metric IN ('EPS', 'Revenue') AND p.tic NOT IN (SELECT tic FROM chosen WHERE verdict <> 'ok')),
winners AS (
    SELECT *, qrt[1:4]::INT * 4 + qrt[6]::INT - 1 - q_shift AS q FROM competing QUALIFY row_number() OVER (
        PARTITION BY tic, metric, source, qrt ORDER BY request_no, line_no, col_no) = 1),
backfill AS (
    SELECT tic, printf('%04dQ%d', q // 4, q % 4 + 1) AS calendar_qrt, source, qrt,
        max(value) FILTER (metric = 'EPS') AS eps, max(value) FILTER (metric = 'Revenue') AS revenue
    FROM winners GROUP BY ALL)
SELECT * FROM backfill
