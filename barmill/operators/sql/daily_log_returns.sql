SELECT symbol, date, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS log_return
FROM {positive_daily_closes}
QUALIFY log_return IS NOT NULL
