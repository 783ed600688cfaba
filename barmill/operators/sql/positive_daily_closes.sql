SELECT DISTINCT symbol, date, close FROM daily_bars WHERE close > 0 AND NOT isnan(close)
