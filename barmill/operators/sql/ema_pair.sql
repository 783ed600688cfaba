SELECT symbol, date, ema_9, ema_20 FROM {features_of_incomplete_bars}
