SELECT * FROM {distinct_deliveries} QUALIFY run_date = max(run_date) OVER (PARTITION BY symbol, date)
