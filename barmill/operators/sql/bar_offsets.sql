SELECT symbol, datetime, lag(close) OVER along AS prev_close, lag(close, 5) OVER along AS close_5_back,
       lead(close) OVER along AS next_close, close - prev_close AS close_change
FROM (SELECT DISTINCT symbol, datetime, if(isnan(close), NULL, close) AS close FROM intraday_bars)
WINDOW along AS (PARTITION BY symbol ORDER BY datetime)
