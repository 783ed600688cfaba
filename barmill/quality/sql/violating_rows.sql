WITH bars AS (SELECT symbol, date, close, atr_14d, mom_20d FROM {daily_features})
SELECT symbol, date, 'close' AS column_name, close AS observed FROM bars WHERE close <= 0
UNION ALL
SELECT symbol, date, 'atr_14d', atr_14d FROM bars WHERE atr_14d <= 0
UNION ALL
SELECT symbol, date, 'mom_20d', mom_20d FROM bars WHERE mom_20d NOT BETWEEN -0.5 AND 1
