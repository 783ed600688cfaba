SELECT symbol, date, ema_20, macd_signal, mom_20d, is_month_end FROM {daily_features}
