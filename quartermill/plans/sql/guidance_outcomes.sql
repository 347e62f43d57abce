-- How often each company reported below, within or above its own guidance.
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
SELECT tic, metric, count(*) FILTER (a.value < l.value) AS n_below,
    count(*) FILTER (a.value BETWEEN l.value AND h.value) AS n_within,
    count(*) FILTER (a.value > h.value) AS n_above, n_within / count(*) AS within_share
FROM figures a JOIN figures l USING (tic, calendar_qrt, metric)
    JOIN figures h USING (tic, calendar_qrt, metric)
WHERE a.source = 'Actual' AND l.source = 'G_low' AND h.source = 'G_high' AND l.value <= h.value
GROUP BY tic, metric
