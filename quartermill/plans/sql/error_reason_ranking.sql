-- Load errors grouped into reasons and ranked per stage.
SELECT CASE func_nm WHEN 'initial_report' THEN 'initial_load' ELSE func_nm END AS stage,
    coalesce(nullif(trim(regexp_replace(regexp_replace(lower(regexp_extract(description, '^[^\r\n]*')),
        '[0-9]+', '#', 'g'), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), ''), '(none)') AS reason,
    count(*) AS n_errors, count(DISTINCT tic_name) AS n_tickers, max(logged_at) AS last_seen_at,
    (rank() OVER (PARTITION BY stage ORDER BY count(*) DESC))::INT AS reason_rank
FROM (SELECT DISTINCT * FROM load_log WHERE status = 'ERROR') GROUP BY stage, reason
