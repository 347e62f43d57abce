-- When each quarter's reported EPS first appeared among the arriving loads.
WITH loads AS (
    SELECT DISTINCT load_id, loaded_at, tic, calendar_qrt, source, qrt,
        CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(revenue) THEN revenue END AS revenue
    FROM estimate_history),
releases AS (
    FROM loads WHERE source = 'Actual'
    WINDOW w AS (PARTITION BY tic, calendar_qrt ORDER BY loaded_at, load_id)
    QUALIFY eps IS NOT NULL AND count(eps) OVER w = 1 AND row_number() OVER w > 1)
SELECT tic, calendar_qrt, loaded_at AS released_at, eps AS actual_eps,
    (SELECT last(s.eps ORDER BY s.loaded_at, s.load_id) FROM loads s
     WHERE s.tic = r.tic AND s.calendar_qrt = r.calendar_qrt AND s.source = 'Wall_St.'
        AND (s.loaded_at, s.load_id) < (r.loaded_at, r.load_id)) AS street_eps
FROM releases r
