-- Year-over-year growth and trailing four-quarter totals of the reported figures.
WITH loads AS (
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
actuals AS (FROM figures WHERE source = 'Actual' AND q IS NOT NULL)
SELECT tic, n.calendar_qrt, metric, n.value AS actual, max(p.value) FILTER (p.q = n.q - 4) AS year_ago,
    (n.value - year_ago) / nullif(abs(year_ago), 0) AS yoy_growth,
    CASE WHEN count(*) FILTER (p.q > n.q - 4) = 4 THEN round(sum(p.value) FILTER (p.q > n.q - 4), 6) END
        AS trailing_sum
FROM actuals n JOIN actuals p USING (tic, metric) WHERE p.q BETWEEN n.q - 4 AND n.q
GROUP BY tic, n.calendar_qrt, metric, n.value
