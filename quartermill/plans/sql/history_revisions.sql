-- Every change that a reload made to a figure.
WITH loads AS (
    SELECT DISTINCT load_id, loaded_at, tic, calendar_qrt, source, qrt,
        CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(revenue) THEN revenue END AS revenue
    FROM estimate_history),
versions AS (
    SELECT *, 'eps' AS metric, eps AS new_value FROM loads
    UNION ALL SELECT *, 'revenue', revenue FROM loads)
SELECT tic, calendar_qrt, source, metric, load_id, loaded_at, lag(new_value) OVER w AS old_value, new_value,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
        WHEN new_value > old_value THEN 'raised' ELSE 'lowered' END AS change_kind
FROM versions
WINDOW w AS (PARTITION BY tic, calendar_qrt, source, metric ORDER BY loaded_at, load_id)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
