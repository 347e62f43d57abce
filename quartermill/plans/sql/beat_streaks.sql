-- Each company's unbroken runs of quarters above the analysts' EPS forecast.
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
side_by_side AS (
    SELECT tic, calendar_qrt, q, metric,
        max(value) FILTER (source = 'Actual') AS actual,
        max(value) FILTER (source = 'Crowd') AS crowd,
        max(value) FILTER (source = 'Wall_St.') AS street
    FROM figures GROUP BY ALL),
reported AS (FROM side_by_side WHERE metric = 'eps' AND actual IS NOT NULL AND q IS NOT NULL),
beats AS (SELECT tic, q FROM reported WHERE actual > street),
streaks AS (
    SELECT tic, s.q AS first_q, min(e.q) AS last_q
    FROM (FROM beats EXCEPT SELECT tic, q + 1 FROM beats) s
    JOIN (FROM beats EXCEPT SELECT tic, q - 1 FROM beats) e USING (tic) WHERE e.q >= s.q GROUP BY ALL)
SELECT tic, printf('%04dQ%d', first_q // 4, first_q % 4 + 1) AS first_qrt,
    printf('%04dQ%d', last_q // 4, last_q % 4 + 1) AS last_qrt,
    (last_q - first_q + 1)::INT AS n_quarters,
    last_q = (SELECT max(q) FROM reported r WHERE r.tic = streaks.tic) AS ongoing
FROM streaks
