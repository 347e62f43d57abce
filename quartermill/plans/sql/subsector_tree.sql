-- Every list read as sections: each sector with its sub-sector slugs in order.
WITH list_lines AS (
    SELECT file_name, unnest(ls) AS line, generate_subscripts(ls, 1)::INT AS line_no
    FROM (SELECT file_name, CASE WHEN content = '' THEN []
        ELSE regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS ls
            FROM sector_lists)),
worded AS (
    SELECT *, string_split(regexp_replace(
        replace(replace(lower(line), ',', ''), '.', ' dot'), '[\t-\r\x{85}\p{Z}]+$', ''), ' ') AS words
    FROM list_lines),
placed AS (
    SELECT *, coalesce(max(line_no) FILTER (list_contains(words, '»'))
        OVER (PARTITION BY file_name ORDER BY line_no), 0) AS header_no
    FROM worded),
headers AS (
    SELECT file_name, header_no, coalesce(array_to_string(words[:-2], '-'), '') AS sector
    FROM placed WHERE line_no = header_no
    QUALIFY row_number() OVER (PARTITION BY file_name, sector ORDER BY header_no DESC) = 1
    UNION ALL
    SELECT file_name, 0, 'first pass' FROM sector_lists
    WHERE file_name NOT IN (SELECT file_name FROM placed WHERE header_no > 0))
SELECT file_name, sector, coalesce(list(
    array_to_string(list_transform(words, lambda w : if(w = '&', 'and', w)), '-') ORDER BY line_no)
    FILTER (line_no > header_no), []) AS sub_sectors
FROM headers LEFT JOIN placed USING (file_name, header_no) GROUP BY ALL
