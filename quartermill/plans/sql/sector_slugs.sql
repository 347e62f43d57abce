-- The address slug of every line of every sector list.
WITH list_lines AS (
    SELECT file_name, unnest(ls) AS line, generate_subscripts(ls, 1)::INT AS line_no
    FROM (SELECT file_name, CASE WHEN content = '' THEN []
        ELSE regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') END AS ls
            FROM sector_lists))
SELECT file_name, line_no, replace(regexp_replace(lower(line), '[\t-\r\x{85}\p{Z}]+$', ''), ' ', '-') AS slug
FROM list_lines
