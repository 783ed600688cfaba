WITH series_rows AS (
    SELECT *, datetime::DATE AS date, symbol AS series, datetime AS place FROM {complete_intraday_bars}
)
SELECT symbol, datetime, date, ema_20, ema_9, mom_5d, mom_10d, mom_20d, atr_14d, rsi_14d, macd_line, macd_signal,
       macd_hist, day_of_week, month, is_month_end
FROM {price_features}
