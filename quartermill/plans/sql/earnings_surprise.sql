-- Each reported figure against the crowd's and the analysts' forecast.
WITH loads AS (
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
figures AS (SELECT * FROM all_figures WHERE value IS NOT NULL)
SELECT tic, calendar_qrt, metric, e.source, e.value AS estimate, a.value AS actual,
    actual - estimate AS surprise, surprise / nullif(abs(estimate), 0) AS surprise_ratio,
    CASE WHEN actual > estimate THEN 'beat' WHEN actual < estimate THEN 'miss' ELSE 'met' END AS outcome
FROM figures e JOIN figures a USING (tic, calendar_qrt, metric)
WHERE a.source = 'Actual' AND e.source IN ('Crowd', 'Wall_St.')
