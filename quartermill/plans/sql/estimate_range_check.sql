-- The estimates and means that lie outside their own low and high.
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
figures AS (SELECT * FROM all_figures WHERE value IS NOT NULL),
families AS (
    SELECT tic, calendar_qrt, base AS family, metric, max(value) FILTER (source = base) AS base_value,
        max(value) FILTER (source = base[1] || '_mean') AS mean_value,
        max(value) FILTER (source = base[1] || '_low') AS low_value,
        max(value) FILTER (source = base[1] || '_high') AS high_value
    FROM figures JOIN (VALUES ('Crowd'), ('Panel'), ('Wall_St.'), ('Guidance')) b(base)
        ON source[1] = base[1]
    GROUP BY ALL)
SELECT *, CASE WHEN low_value > high_value THEN 'low_above_high'
    WHEN base_value NOT BETWEEN low_value AND high_value THEN 'base_outside'
    WHEN mean_value NOT BETWEEN low_value AND high_value THEN 'mean_outside' END AS problem
FROM families WHERE problem IS NOT NULL
