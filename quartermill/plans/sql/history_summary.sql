-- The size and fill of the history per sector and in total.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
listed AS (SELECT * FROM first_lines WHERE snapshot_date = DATE '2024-05-06'),
loads AS (
    SELECT DISTINCT load_id, loaded_at, tic, calendar_qrt, source, qrt,
        CASE WHEN isfinite(eps) THEN eps END AS eps, CASE WHEN isfinite(revenue) THEN revenue END AS revenue
    FROM estimate_history),
current_rows AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY tic, calendar_qrt, source ORDER BY loaded_at DESC, load_id DESC) = 1)
SELECT sector, count(DISTINCT tic) AS n_tickers, count(DISTINCT calendar_qrt) AS n_quarters,
    count(DISTINCT source) AS n_sources, count(*) AS n_rows, count(eps) AS n_eps,
    count(revenue) AS n_revenue, count(DISTINCT (calendar_qrt, source)) AS wide_rows,
    3 * count(DISTINCT tic) AS wide_columns
FROM (SELECT c.*, coalesce(sector, 'unknown') AS sector FROM current_rows c LEFT JOIN listed USING (tic))
GROUP BY ROLLUP (sector)
