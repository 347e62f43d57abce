-- Import old ticker files, and return the accepted and the quarantined lines together.
WITH named AS (
    SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, string_split(path, '/')[-1] AS name,
        CASE WHEN content = '' THEN []
        ELSE regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS ls
    FROM archive_files),
files AS (
    SELECT *, CASE WHEN regexp_full_match(name, '(?s)\d{4}-\d\d-\d\d_.+\.csv')
            THEN TRY_CAST(name[:10] AS DATE) END AS file_date,
        CASE WHEN file_date IS NOT NULL THEN name[12:-5] END AS suffix
    FROM named),
file_lines AS (
    SELECT * EXCLUDE (ls), unnest(ls) AS line, generate_subscripts(ls, 1)::INT AS line_no FROM files),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),', 1),
        lambda f : nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) END AS fields
    FROM file_lines WHERE suffix = 'tickers'),
fitted AS (
    SELECT l.path, l.line_no, l.file_date, h.fields AS header,
        CASE WHEN len(l.fields) = len(h.fields) THEN l.fields END AS f
    FROM split l JOIN split h ON h.path = l.path AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line <> '')
SELECT path, line_no, file_date AS snapshot_date, f[list_position(header, 'tic')] AS tic,
    f[list_position(header, 'Qurter')] AS fiscal_qrt,
    TRY_CAST(regexp_extract(f[list_position(header, 'Report')],
        '^(\d{4}-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$', 1) AS DATE) AS report_date,
    f[list_position(header, 'Sector')] AS sector, f[list_position(header, 'Time')] AS report_time,
    CASE WHEN f IS NULL THEN 'bad_width' WHEN tic IS NULL THEN 'no_tic'
        WHEN NOT regexp_full_match(coalesce(fiscal_qrt, ''), 'FQ[1-4] ‘\d\d') THEN 'bad_label'
        WHEN report_date IS NULL THEN 'bad_date'
        WHEN report_time IN ('BMO', 'AMC') THEN 'ok' ELSE 'bad_time' END AS verdict
FROM fitted
