-- The first page of every listing and each further one that was fetched, with its last usable fetch.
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
    WHERE file_name NOT IN (SELECT file_name FROM placed WHERE header_no > 0)),
listings AS (
    SELECT sector, array_to_string(list_transform(words, lambda w : if(w = '&', 'and', w)), '-') AS sub_sector,
        'https://estimates.example/sectors/' || sector || '/industries/' || sub_sector || '?per=300&page=' AS start
    FROM headers JOIN placed USING (file_name, header_no)
    WHERE file_name = 'subsectors.txt' AND line_no > header_no
    UNION
    SELECT replace(regexp_replace(lower(line), '[\t-\r\x{85}\p{Z}]+$', ''), ' ', '-') AS sector, NULL,
        'https://estimates.example/sectors/' || sector || '?per=999&page='
    FROM list_lines WHERE file_name = 'sectors.txt'),
urls AS (
    SELECT sector, sub_sector, start || '1' AS url FROM listings
    UNION
    SELECT sector, sub_sector, url
    FROM listings JOIN sector_pages ON rtrim(url, '0123456789') = start AND url <> start)
SELECT sector, sub_sector, url, max(fetched_at) FILTER (http_status < 400 AND html IS NOT NULL) AS last_usable_at
FROM urls LEFT JOIN sector_pages USING (url) GROUP BY ALL
