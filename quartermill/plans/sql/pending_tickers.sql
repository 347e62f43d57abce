-- The tickers whose history still needed loading at the end of each snapshot day.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1)
SELECT snapshot_date, tic, sector, fiscal_qrt, max(logged_at) AS last_ok_at
FROM first_lines LEFT JOIN load_log ON tic_name = tic AND func_nm = 'initial_load' AND status = 'OK'
    AND logged_at < snapshot_date + 1
GROUP BY ALL HAVING last_ok_at IS NULL OR last_ok_at < snapshot_date - 3
