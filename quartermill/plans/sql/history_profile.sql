-- The distribution of the figures per source and metric; the ``stats`` command prints it.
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
counted AS (SELECT *, count(value) OVER (PARTITION BY source, metric, value) AS n FROM all_figures)
SELECT source, metric, count(value) AS n_values, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    first(value ORDER BY n DESC, value) AS top_value
FROM counted GROUP BY ALL
