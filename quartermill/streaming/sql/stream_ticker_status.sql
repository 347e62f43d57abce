-- Each ticker's latest status per stage, kept up to date from the load log.
SELECT tic_name, CASE func_nm WHEN 'initial_report' THEN 'initial_load' ELSE func_nm END AS stage,
    max(logged_at) FILTER (status = 'OK') AS last_ok_at,
    max(logged_at) FILTER (status = 'ERROR') AS last_error_at,
    last(status ORDER BY logged_at, status) = 'ERROR' AS failing
FROM load_log WHERE tic_name IS NOT NULL AND status IN ('OK', 'ERROR') GROUP BY ALL
