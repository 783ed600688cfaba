SELECT * EXCLUDE (run_date), min(run_date) OVER bar AS first_run_date, run_date AS last_run_date
FROM {distinct_deliveries}
WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY run_date = max(run_date) OVER bar
