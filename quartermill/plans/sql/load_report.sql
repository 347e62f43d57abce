-- Write the report of when each ticker's listing, history and current figures were loaded.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
listed AS (SELECT * FROM first_lines WHERE snapshot_date = DATE '2024-05-06'),
names AS (SELECT tic FROM ticker_snapshots UNION SELECT tic_name FROM load_log)
SELECT tic, tic IN (SELECT tic FROM listed) AS listed,
    max(logged_at) FILTER (status = 'OK' AND func_nm = 'tic_load') AS ticker_loaded_at,
    max(logged_at) FILTER (status = 'OK' AND func_nm = 'initial_load') AS history_loaded_at,
    max(logged_at) FILTER (status = 'OK' AND func_nm = 'current_load') AS current_loaded_at,
    max(logged_at) FILTER (status = 'ERROR') AS last_error_at
FROM names LEFT JOIN load_log ON tic = tic_name WHERE tic IS NOT NULL GROUP BY tic
