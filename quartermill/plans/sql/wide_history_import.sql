-- Import old wide history files into the long layout.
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
grid AS (
    SELECT path, file_date, line_no, len(f) AS width, f[1] AS calendar_qrt, f[2] AS source,
        unnest(f) AS cell, generate_subscripts(f, 1) AS col
    FROM (SELECT *, string_split(line, ',') AS f FROM file_lines WHERE suffix = 'history_data')),
heads AS (
    SELECT path, width, col, t.cell AS tic, regexp_replace(f.cell, '(\.\d+)+$', '') AS field
    FROM grid t JOIN grid f USING (path, width, col) WHERE t.line_no = 1 AND f.line_no = 2 AND col > 2),
blocks AS (
    SELECT *, max(col) FILTER (field = 'qrt') OVER (PARTITION BY path ORDER BY col) AS block FROM heads),
read_blocks AS (
    SELECT path, line_no, max(tic) FILTER (col = block) AS tic, file_date, calendar_qrt, source, block,
        max(cell) FILTER (col = block) AS qrt,
        first(CASE WHEN isfinite(TRY_CAST(replace(cell, ',', '') AS DOUBLE))
            AND regexp_full_match(replace(cell, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(cell, ',', '') AS DOUBLE) END ORDER BY col) FILTER (field = 'EPS') AS eps,
        first(CASE WHEN isfinite(TRY_CAST(replace(cell, ',', '') AS DOUBLE))
            AND regexp_full_match(replace(cell, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(cell, ',', '') AS DOUBLE) END ORDER BY col)
                FILTER (field = 'Revenue') AS revenue
    FROM grid JOIN blocks USING (path, width, col) WHERE line_no > 3 GROUP BY ALL)
SELECT * EXCLUDE (block) FROM read_blocks WHERE qrt <> ''
QUALIFY row_number() OVER (PARTITION BY path, line_no, tic ORDER BY block DESC) = 1
