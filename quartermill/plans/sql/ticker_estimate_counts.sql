-- Store the day's tickers with the numbers of estimates behind their current quarter.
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
    FROM estimate_history)
SELECT t.tic, sector, fiscal_qrt, eps AS eps_estimates, revenue AS revenue_estimates,
    loaded_at AS counted_at
FROM listed t LEFT JOIN loads l
    ON l.tic = t.tic AND source = 'Estimates' AND qrt = printf('%04dQ%d', fiscal // 4, fiscal % 4 + 1)
QUALIFY row_number() OVER (
    PARTITION BY t.tic ORDER BY loaded_at DESC, load_id DESC, calendar_qrt DESC) = 1
