SELECT symbol, date, if(macd_hist > 0, 'bullish', 'bearish') AS direction, close, macd_hist
FROM {daily_features}
WHERE abs(macd_hist) > 1e-6
QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY date)
