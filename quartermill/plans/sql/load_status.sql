-- Whether each ticker was listed successfully on the day, and its history loaded freshly.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
listed AS (SELECT * FROM first_lines WHERE snapshot_date = DATE '2024-05-06')
SELECT tic, operation AS func_nm, EXISTS (
    SELECT 1 FROM load_log l
    WHERE tic_name = tic AND l.func_nm = operation AND status = 'OK' AND logged_at >= start) AS ok
FROM (SELECT tic, unnest(['tic_load', 'initial_load']) AS operation,
        unnest([DATE '2024-05-06', DATE '2024-05-03']) AS start FROM listed)
