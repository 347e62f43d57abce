-- The sector on each ticker's own pages against the sectors that the snapshot lists it in.
WITH shown AS (
    SELECT tic, replace(lower(regexp_replace(string_split(breadcrumb, '»')[1],
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')), ' ', '-') AS page_sector
    FROM metric_pages WHERE http_status < 400 AND breadcrumb <> ''
    QUALIFY row_number() OVER (PARTITION BY tic ORDER BY fetched_at DESC, fetch_id DESC) = 1),
sectors AS (
    SELECT tic, list(DISTINCT sector ORDER BY sector) AS names FROM ticker_snapshots
    WHERE snapshot_date = DATE '2024-05-06' GROUP BY tic)
SELECT tic, page_sector, coalesce(names, []) AS listed_sectors,
    CASE WHEN names IS NULL THEN 'unlisted' WHEN list_contains(names, page_sector) THEN 'agrees'
        ELSE 'differs' END AS verdict
FROM shown LEFT JOIN sectors USING (tic)
