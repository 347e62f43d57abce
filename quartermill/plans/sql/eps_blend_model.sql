-- Per sector, the best blend of the analysts' and the crowd's forecast, and its test error.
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
all_figures AS (
    SELECT tic, calendar_qrt, source, 'eps' AS metric, eps AS value FROM current_rows
    UNION ALL SELECT tic, calendar_qrt, source, 'revenue', revenue FROM current_rows),
figures AS (SELECT * FROM all_figures WHERE value IS NOT NULL),
side_by_side AS (
    SELECT tic, calendar_qrt, metric,
        max(value) FILTER (source = 'Actual') AS actual,
        max(value) FILTER (source = 'Crowd') AS crowd,
        max(value) FILTER (source = 'Wall_St.') AS street
    FROM figures GROUP BY ALL),
by_sector AS (
    SELECT s.*, coalesce(sector, 'unknown') AS sector FROM side_by_side s LEFT JOIN listed USING (tic)),
cases AS (
    SELECT sector, calendar_qrt < '2023Q1' AS trains, crowd - street AS x, actual - street AS y
    FROM by_sector WHERE metric = 'eps' AND x + y IS NOT NULL),
fits AS (
    SELECT sector, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS crowd_weight
    FROM cases WHERE trains GROUP BY sector HAVING max(x) - min(x) >= 1e-9)
SELECT sector, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
    intercept, crowd_weight, avg(abs(y - intercept - crowd_weight * x)) FILTER (NOT trains) AS blend_mae,
    avg(abs(y)) FILTER (NOT trains) AS street_mae
FROM cases LEFT JOIN fits USING (sector) GROUP BY sector, intercept, crowd_weight
