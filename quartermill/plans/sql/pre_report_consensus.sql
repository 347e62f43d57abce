-- The last forecasts that were loaded before each company's announcement.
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
wanted AS (
    SELECT tic, unnest(['Crowd', 'Wall_St.']) AS source,
        report_date + to_hours(if(report_time = 'AMC', 16, 0)) AS cutoff_at
    FROM listed WHERE report_date IS NOT NULL)
SELECT w.*, loaded_at, eps, revenue
FROM wanted w LEFT JOIN loads l
    ON l.tic = w.tic AND l.source = w.source AND calendar_qrt = '2024Q1' AND loaded_at < cutoff_at
QUALIFY row_number() OVER (PARTITION BY w.tic, w.source ORDER BY loaded_at DESC, load_id DESC) = 1
