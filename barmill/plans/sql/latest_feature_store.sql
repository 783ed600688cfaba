SELECT symbol, date, close, ema_9, mom_20d, atr_14d,
       (SELECT count(*) FROM trading_days
        WHERE date > bar.date AND date <= (SELECT max(date) FROM daily_bars))::INT AS sessions_behind
FROM (SELECT * FROM {daily_features} QUALIFY date = max(date) OVER (PARTITION BY symbol)) AS bar
