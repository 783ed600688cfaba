SELECT (SELECT max(date) FROM daily_bars) AS run_date, symbol, date, close, mom_5d, mom_10d, mom_20d, atr_14d
FROM {daily_features}
QUALIFY bool_and(bar_number <= 20000 AND day_of_week <= 5 AND coalesce(atr_14d > 0, true)
                 AND (bar_number <= 20 OR mom_5d + mom_10d + mom_20d IS NOT NULL)) OVER (PARTITION BY symbol)
