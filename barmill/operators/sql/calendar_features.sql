SELECT symbol, date, day_of_week, month, is_month_end FROM {features_of_incomplete_bars}
