-- The runs of quarters missing inside each ticker's history.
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
missing AS (
    SELECT tic, unnest(range(min(q), max(q))) AS q FROM figures GROUP BY tic
    EXCEPT SELECT tic, q FROM figures),
runs AS (SELECT *, q - row_number() OVER (PARTITION BY tic ORDER BY q) AS run FROM missing)
SELECT tic, printf('%04dQ%d', min(q) // 4, min(q) % 4 + 1) AS first_qrt,
    printf('%04dQ%d', max(q) // 4, max(q) % 4 + 1) AS last_qrt,
    count(*)::INT AS n_quarters
FROM runs GROUP BY tic, run
