-- Store all snapshots as dated CSV, replace ``day`` by its cleaned list, and read all back.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
listed AS (SELECT * FROM first_lines WHERE snapshot_date = DATE '2024-05-06')
SELECT line_id, snapshot_date, nullif(tic, '') AS tic, nullif(fiscal_qrt, '') AS fiscal_qrt,
    report_date, nullif(sector, '') AS sector, nullif(report_time, '') AS report_time
FROM ticker_snapshots
WHERE snapshot_date <> DATE '2024-05-06' OR line_id IN (SELECT line_id FROM listed)
