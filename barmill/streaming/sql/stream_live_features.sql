SELECT symbol, datetime, ema_9, macd_line, macd_signal, mom_20d, atr_14d FROM {build_intraday_features}
