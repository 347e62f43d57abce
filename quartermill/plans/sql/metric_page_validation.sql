-- The verdict on every usable metric page. Rejected pages are quarantined with their text.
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
    FROM tables)
SELECT fetch_id, tic, verdict FROM verdicts
