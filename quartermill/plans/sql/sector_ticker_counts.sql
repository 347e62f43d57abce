-- Each snapshot's lines and tickers per sector and in total, and whether any repeats.
SELECT snapshot_date, sector, count(*) AS n_lines, count(DISTINCT tic) AS n_tickers,
    count(tic) > count(DISTINCT tic) AS has_repeats
FROM ticker_snapshots GROUP BY GROUPING SETS ((snapshot_date, sector), (snapshot_date))
