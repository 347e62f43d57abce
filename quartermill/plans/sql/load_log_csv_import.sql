-- Import old load reports, joining error texts that broke over lines.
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
opened AS (
    SELECT *, max(line_no) FILTER (
        regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3},')
        AND TRY_CAST(line[:23] AS TIMESTAMP) IS NOT NULL) OVER (PARTITION BY path ORDER BY line_no) AS start
    FROM file_lines WHERE name = 'report.csv'),
records AS (
    SELECT path, start, string_split(string_agg(line, chr(10) ORDER BY line_no), ',') AS f
    FROM opened WHERE start IS NOT NULL GROUP BY ALL)
SELECT path, start AS line_no, f[1]::TIMESTAMP AS logged_at, nullif(f[2], '') AS logger_nm,
    nullif(f[3], '') AS tic_name, nullif(f[4], '') AS func_nm, nullif(f[5], '') AS status,
    nullif(array_to_string(f[6:], ','), '') AS description
FROM records WHERE len(f) >= 6
