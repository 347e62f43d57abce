-- The reported revenues that are out of scale for their company.
WITH loads AS (
    SELECT DISTINCT load_id, loaded_at, tic, calendar_qrt, source, qrt,
        CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(revenue) THEN revenue END AS revenue
    FROM estimate_history),
current_rows AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY tic, calendar_qrt, source ORDER BY loaded_at DESC, load_id DESC) = 1)
SELECT tic, calendar_qrt, revenue, median(revenue) OVER w AS median_revenue,
    revenue / median_revenue AS ratio
FROM current_rows WHERE source = 'Actual' AND revenue > 0 WINDOW w AS (PARTITION BY tic)
QUALIFY count(*) OVER w >= 5 AND ratio NOT BETWEEN 0.01 AND 100
