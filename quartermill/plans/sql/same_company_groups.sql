-- Share classes and renamed symbols grouped into companies.
WITH RECURSIVE loads AS (
    SELECT DISTINCT load_id, loaded_at, tic, calendar_qrt, source, qrt,
        CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(revenue) THEN revenue END AS revenue
    FROM estimate_history),
current_rows AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY tic, calendar_qrt, source ORDER BY loaded_at DESC, load_id DESC) = 1),
reported AS (FROM current_rows WHERE source = 'Actual' AND revenue > 0),
links AS (
    SELECT a.tic AS one, b.tic AS other FROM reported a JOIN reported b USING (calendar_qrt, eps, revenue)
    GROUP BY ALL HAVING count(*) >= 4),
reach(tic, other) AS (
    SELECT tic, tic FROM estimate_history
    UNION SELECT tic, links.other FROM reach JOIN links ON one = reach.other)
SELECT tic, min(other) AS company_tic, count(DISTINCT other) AS n_symbols FROM reach GROUP BY tic
