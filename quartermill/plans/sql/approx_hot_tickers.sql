-- The tickers whose constant reloading fills the history store.
SELECT tic, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM estimate_history GROUP BY tic QUALIFY est_rows * 100 >= total_rows
