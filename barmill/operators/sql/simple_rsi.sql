SELECT symbol, date, rsi_14d FROM {features_of_incomplete_bars}
