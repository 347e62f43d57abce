-- The snapshot lines that repeat a ticker of the same day.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1)
SELECT s.line_id, snapshot_date, tic, f.line_id AS first_line_id, s.sector <> f.sector AS other_sector,
    (s.fiscal_qrt, s.report_date, s.report_time)
        IS DISTINCT FROM (f.fiscal_qrt, f.report_date, f.report_time) AS other_values
FROM ticker_snapshots s JOIN first_lines f USING (snapshot_date, tic) WHERE s.line_id <> f.line_id
