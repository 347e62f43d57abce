-- Every cell of every accepted metric page, with its source, fiscal quarter and number.
WITH tables AS (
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
    FROM (SELECT *, generate_subscripts(labels, 1)::INT AS col_no FROM sourced))
SELECT * EXCLUDE (fetched_at, token) FROM cells
