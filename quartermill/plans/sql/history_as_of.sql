-- The history as it was known at a past moment, for backtests without hindsight.
WITH loads AS (
    SELECT DISTINCT load_id, loaded_at, tic, calendar_qrt, source, qrt,
        CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(revenue) THEN revenue END AS revenue
    FROM estimate_history)
SELECT tic, calendar_qrt, source, qrt, eps, revenue, loaded_at,
    (SELECT min(n.loaded_at) FROM loads n
     WHERE (n.tic, n.calendar_qrt, n.source) = (l.tic, l.calendar_qrt, l.source)
        AND n.loaded_at >= TIMESTAMP '2024-04-22') AS superseded_at
FROM loads l WHERE loaded_at < TIMESTAMP '2024-04-22'
QUALIFY row_number() OVER (
    PARTITION BY tic, calendar_qrt, source ORDER BY loaded_at DESC, load_id DESC) = 1
