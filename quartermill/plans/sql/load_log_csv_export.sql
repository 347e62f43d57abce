-- Write the log as a comma-separated report by day, and return its lines as read back.
SELECT logged_at::DATE AS log_date, array_to_string(list_transform(
    [strftime(logged_at, '%Y-%m-%d %H:%M:%S.%g'), logger_nm, tic_name, func_nm, status, description],
    lambda f : regexp_replace(replace(coalesce(f, ''), ',', ';'), '[\r\n]', ' ', 'g')), ',') AS line
FROM load_log
