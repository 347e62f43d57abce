-- How far each company's fiscal quarter is from the calendar on each day, and when that moves.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1)
SELECT snapshot_date, tic, printf('%04dQ%d', fiscal // 4, fiscal % 4 + 1) AS qrt,
    printf('%04dQ%d', season // 4, season % 4 + 1) AS calendar_qrt, q_shift,
    coalesce(q_shift <> lag(q_shift IGNORE NULLS) OVER (PARTITION BY tic ORDER BY snapshot_date), false)
        AS shift_changed
FROM first_lines
