-- The tickers added, removed or changed from each snapshot to the next.
WITH first_lines AS (
    SELECT *, year(snapshot_date) * 4 + quarter(snapshot_date) - 2 AS season,
        CASE WHEN regexp_full_match(fiscal_qrt, 'FQ[1-4] ‘[0-9]{2}')
            THEN (2000 + TRY_CAST(fiscal_qrt[6:7] AS INT)) * 4 + TRY_CAST(fiscal_qrt[3] AS INT) - 1
        END AS fiscal,
        (fiscal - season)::INT AS q_shift
    FROM ticker_snapshots WHERE tic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tic ORDER BY line_id) = 1),
dates AS (
    SELECT snapshot_date, row_number() OVER w AS day_no, lag(snapshot_date) OVER w AS previous_date,
        lead(snapshot_date) OVER w AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM ticker_snapshots) WINDOW w AS (ORDER BY snapshot_date)),
days AS (SELECT * FROM first_lines JOIN dates USING (snapshot_date)),
compared AS (
    SELECT coalesce(n.snapshot_date, o.next_date) AS snapshot_date, coalesce(n.tic, o.tic) AS tic,
        coalesce(n.previous_date, o.snapshot_date) AS previous_date,
        CASE WHEN o.tic IS NULL THEN 'added' WHEN n.tic IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        list_filter([
            if(n.fiscal_qrt IS DISTINCT FROM o.fiscal_qrt, 'fiscal_qrt', NULL),
            if(n.report_date IS DISTINCT FROM o.report_date, 'report_date', NULL),
            if(n.report_time IS DISTINCT FROM o.report_time, 'report_time', NULL),
            if(n.sector IS DISTINCT FROM o.sector, 'sector', NULL)
        ], lambda f : f IS NOT NULL AND n.tic = o.tic) AS changed_fields
    FROM days n FULL JOIN days o ON n.tic = o.tic AND n.day_no = o.day_no + 1)
SELECT * FROM compared WHERE snapshot_date IS NOT NULL AND previous_date IS NOT NULL
    AND (change_kind <> 'changed' OR len(changed_fields) > 0)
