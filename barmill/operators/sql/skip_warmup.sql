SELECT symbol, date, bar_number::INT AS bar_number, close, mom_5d, mom_10d, mom_20d
FROM {daily_features}
WHERE bar_number > 20
