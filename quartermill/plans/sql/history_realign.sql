-- Write all figures under the calendar quarters that the present fiscal shifts give.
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
newest AS (
    SELECT * RENAME (calendar_qrt AS old_calendar_qrt), CASE WHEN regexp_full_match(qrt, '[0-9]{4}Q[1-4]')
        THEN TRY_CAST(qrt[1:4] AS INT) * 4 + TRY_CAST(qrt[6] AS INT) - 1 END AS q FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY tic, qrt, source ORDER BY loaded_at DESC, load_id DESC, calendar_qrt DESC) = 1)
SELECT tic, qrt, source,
    coalesce(printf('%04dQ%d', (q - q_shift) // 4, (q - q_shift) % 4 + 1), old_calendar_qrt) AS calendar_qrt,
    old_calendar_qrt, eps, revenue, calendar_qrt <> old_calendar_qrt AS moved
FROM newest LEFT JOIN listed USING (tic)
