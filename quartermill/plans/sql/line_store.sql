-- Write each folder's scraped text to a store, append its sequel, and read the lines back.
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
    SELECT * EXCLUDE (ls), unnest(ls) AS line, generate_subscripts(ls, 1)::INT AS line_no FROM files)
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY name, l.line_no))::INT AS line_no,
    regexp_replace(line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS line
FROM file_lines l WHERE name IN ('scraped.txt', 'scraped_more.txt')
