SELECT symbol, date, macd_line, macd_signal, macd_hist FROM {features_of_incomplete_bars}
