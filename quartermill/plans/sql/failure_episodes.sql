-- Each ticker's runs of failed attempts, and when it recovered.
WITH attempts AS (
    SELECT DISTINCT tic_name, CASE func_nm WHEN 'initial_report'
        THEN 'initial_load' ELSE func_nm END AS stage, logged_at, status FROM load_log
    WHERE tic_name IS NOT NULL AND status IN ('OK', 'ERROR')),
numbered AS (
    SELECT *, count(*) FILTER (status = 'OK') OVER (PARTITION BY tic_name, stage
        ORDER BY logged_at, status ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS episode
    FROM attempts)
SELECT tic_name, stage, min(logged_at) AS started_at,
    max(logged_at) FILTER (status = 'ERROR') AS last_error_at,
    count(*) FILTER (status = 'ERROR') AS n_errors, max(logged_at) FILTER (status = 'OK') AS recovered_at
FROM numbered GROUP BY tic_name, stage, episode HAVING n_errors > 0
