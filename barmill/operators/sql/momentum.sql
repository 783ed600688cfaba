SELECT symbol, date, mom_5d, mom_10d, mom_20d FROM {features_of_incomplete_bars}
