SELECT symbol, date, true_range, atr_14d FROM {features_of_incomplete_bars}
