-- Stored loads that were never logged, and logged successes whose data was never stored.
SELECT coalesce(tic, tic_name) AS tic, coalesce(loaded_at, logged_at) AS event_at,
    if(tic_name IS NULL, 'not_logged', 'not_stored') AS problem
FROM (SELECT DISTINCT tic, loaded_at FROM estimate_history) h
FULL JOIN (SELECT DISTINCT tic_name, logged_at FROM load_log
           WHERE tic_name IS NOT NULL AND status = 'OK' AND func_nm IN ('initial_load', 'current_load'))
    ON tic = tic_name AND logged_at BETWEEN loaded_at AND loaded_at + INTERVAL 60 SECONDS
WHERE h.tic IS NULL OR tic_name IS NULL
