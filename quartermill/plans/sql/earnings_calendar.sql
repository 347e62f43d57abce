-- The upcoming announcements by day, slot and sector.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
listed AS (SELECT * FROM first_lines WHERE snapshot_date = DATE '2024-05-06'),
upcoming AS (
    SELECT *, EXISTS (
        SELECT 1 FROM ticker_snapshots s
        WHERE s.tic = l.tic AND s.fiscal_qrt = l.fiscal_qrt AND s.snapshot_date < l.snapshot_date
            AND s.report_date <> l.report_date) AS moved
    FROM listed l WHERE report_date >= snapshot_date)
SELECT report_date, if(report_time IN ('BMO', 'AMC'), report_time, 'unknown') AS slot, sector,
    count(*) AS n_tickers, list(tic ORDER BY tic) AS tickers, count(*) FILTER (moved) AS n_moved
FROM upcoming GROUP BY ALL
