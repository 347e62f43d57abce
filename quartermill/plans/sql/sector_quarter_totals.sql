-- Reported revenue by sector and quarter, with like-for-like growth.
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
    SELECT *, CASE WHEN regexp_full_match(calendar_qrt, '[0-9]{4}Q[1-4]')
        THEN TRY_CAST(calendar_qrt[1:4] AS INT) * 4 + TRY_CAST(calendar_qrt[6] AS INT) - 1 END AS q
    FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY tic, calendar_qrt, source ORDER BY loaded_at DESC, load_id DESC) = 1),
all_figures AS (
    SELECT tic, calendar_qrt, q, source, 'eps' AS metric, eps AS value FROM current_rows
    UNION ALL SELECT tic, calendar_qrt, q, source, 'revenue', revenue FROM current_rows),
figures AS (SELECT * FROM all_figures WHERE value IS NOT NULL),
side_by_side AS (
    SELECT tic, calendar_qrt, q, metric,
        max(value) FILTER (source = 'Actual') AS actual,
        max(value) FILTER (source = 'Crowd') AS crowd,
        max(value) FILTER (source = 'Wall_St.') AS street
    FROM figures GROUP BY ALL),
by_sector AS (
    SELECT s.*, coalesce(sector, 'unknown') AS sector FROM side_by_side s LEFT JOIN listed USING (tic)),
revenues AS (FROM by_sector WHERE metric = 'revenue' AND actual IS NOT NULL AND q IS NOT NULL)
SELECT n.sector, n.calendar_qrt, count(*) AS n_tickers, sum(n.actual) AS total_revenue,
    count(p.actual) AS n_comparable,
    sum(n.actual) FILTER (p.actual IS NOT NULL) / nullif(sum(p.actual), 0) AS growth_factor
FROM revenues n LEFT JOIN revenues p ON p.tic = n.tic AND p.q = n.q - 4 GROUP BY ALL
