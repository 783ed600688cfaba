SELECT symbol, date, close, high, low, open, volume, rsi, ema_20, ema_9, mom_5d, mom_10d, mom_20d, atr_14d,
       rsi_14d, macd_line, macd_signal, macd_hist, day_of_week, month, is_month_end
FROM {daily_features} JOIN (SELECT symbol, date, rsi FROM {curate_bars}) USING (symbol, date)
