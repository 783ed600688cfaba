SELECT symbol, year(run_date)::INT AS year, * EXCLUDE (symbol, run_date)
FROM {ingest_daily_snapshot}
WHERE date > run_date - INTERVAL 12 MONTH AND date <= run_date
