SELECT symbol, run_date, count(date) AS row_count, max(date) FILTER (close IS NOT NULL) AS newest_date,
       CASE WHEN row_count = 0 THEN 'empty' WHEN newest_date >= run_date THEN 'fresh' ELSE 'stale' END AS status
FROM (SELECT symbol, min(run_date) AS first_run FROM vendor_bars GROUP BY symbol)
JOIN (SELECT DISTINCT run_date FROM vendor_bars) ON run_date >= first_run
LEFT JOIN {distinct_deliveries} USING (symbol, run_date)
GROUP BY symbol, run_date
