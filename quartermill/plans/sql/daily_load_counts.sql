-- Loaded and failed tickers per day and stage.
SELECT logged_at::DATE AS log_date, CASE func_nm WHEN 'initial_report'
    THEN 'initial_load' ELSE func_nm END AS stage,
    count(DISTINCT tic_name) FILTER (status = 'OK') AS tickers_ok,
    count(DISTINCT tic_name) FILTER (status IN ('OK', 'ERROR')) - tickers_ok AS tickers_failed,
    count(*) FILTER (status = 'ERROR' AND tic_name IS NULL) AS stage_errors
FROM (SELECT DISTINCT * FROM load_log) GROUP BY log_date, stage
