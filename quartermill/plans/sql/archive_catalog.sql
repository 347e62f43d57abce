-- Every stored file by date and suffix, with the newest of each kind marked.
WITH named AS (
    SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, string_split(path, '/')[-1] AS name,
        CASE WHEN content = '' THEN []
        ELSE regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS ls
    FROM archive_files),
files AS (
    SELECT *, CASE WHEN regexp_full_match(name, '(?s)\d{4}-\d\d-\d\d_.+\.csv')
            THEN TRY_CAST(name[:10] AS DATE) END AS file_date,
        CASE WHEN file_date IS NOT NULL THEN name[12:-5] END AS suffix
    FROM named)
SELECT path, folder, file_date, suffix,
    coalesce(file_date = max(file_date) OVER (PARTITION BY folder, suffix), false) AS is_latest,
    len(ls) AS n_lines
FROM files
