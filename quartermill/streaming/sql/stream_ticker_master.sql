-- One current row per ticker ever listed, kept up to date as snapshots land.
SELECT tic, min(snapshot_date) OVER (PARTITION BY tic) AS first_seen, snapshot_date AS last_seen,
    fiscal_qrt, report_date, report_time, sector
FROM ticker_snapshots WHERE tic IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tic ORDER BY snapshot_date DESC, line_id) = 1
