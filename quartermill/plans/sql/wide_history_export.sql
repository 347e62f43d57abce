-- Export the history as wide CSV files per sector, and return their lines as read back.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
listed AS (SELECT * FROM first_lines WHERE snapshot_date = DATE '2024-05-06'),
loads AS (
    SELECT DISTINCT load_id, loaded_at, tic, calendar_qrt, source, qrt,
        CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(revenue) THEN revenue END AS revenue
    FROM estimate_history),
current_rows AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY tic, calendar_qrt, source ORDER BY loaded_at DESC, load_id DESC) = 1),
members AS (
    SELECT tic, sector, ((row_number() OVER (PARTITION BY sector ORDER BY tic) - 1) // 2000 + 1)::INT
        AS file_no
    FROM (SELECT DISTINCT tic, coalesce(sector, 'unknown') AS sector
          FROM current_rows LEFT JOIN listed USING (tic))),
file_lines AS (
    SELECT *, (row_number() OVER (PARTITION BY sector, file_no ORDER BY calendar_qrt, source) + 3)::INT
        AS line_no
    FROM (SELECT DISTINCT sector, file_no, calendar_qrt, source FROM current_rows JOIN members USING (tic)))
SELECT sector, file_no, line_no, calendar_qrt, source, list(qrt ORDER BY tic) AS qrts,
    list(eps ORDER BY tic) AS eps_values, list(revenue ORDER BY tic) AS revenue_values
FROM file_lines JOIN members USING (sector, file_no)
    LEFT JOIN current_rows USING (tic, calendar_qrt, source)
GROUP BY ALL
