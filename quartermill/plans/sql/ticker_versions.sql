-- The versioned ticker table, built from the other snapshots and then merged with ``day``.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
dates AS (
    SELECT snapshot_date, row_number() OVER w AS day_no, lag(snapshot_date) OVER w AS previous_date,
        lead(snapshot_date) OVER w AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM ticker_snapshots) WINDOW w AS (ORDER BY snapshot_date)),
days AS (SELECT * FROM first_lines JOIN dates USING (snapshot_date)),
runs AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY tic, fiscal_qrt, report_date, report_time, sector ORDER BY day_no) AS run
    FROM days)
SELECT tic, min(snapshot_date) AS valid_from, last(next_date ORDER BY day_no) AS valid_to,
    fiscal_qrt, report_date, report_time, sector, count(*) AS n_snapshots
FROM runs GROUP BY tic, run, fiscal_qrt, report_date, report_time, sector
