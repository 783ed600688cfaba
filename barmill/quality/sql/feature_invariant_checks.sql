SELECT symbol, count(*) AS row_count,
       bool_or(bar_number > 20 AND mom_5d IS NULL) AS mom_5d_has_null,
       bool_or(bar_number > 20 AND mom_10d IS NULL) AS mom_10d_has_null,
       bool_or(bar_number > 20 AND mom_20d IS NULL) AS mom_20d_has_null,
       count(*) FILTER (atr_14d <= 0) AS atr_not_positive,
       count(*) FILTER (round(rsi_14d, 9) NOT BETWEEN 0 AND 100) AS rsi_out_of_bounds
FROM {daily_features}
GROUP BY symbol
