SELECT DISTINCT symbol, date, if(isnan(close), NULL, close) AS close, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(open), NULL, open) AS open, volume
FROM daily_bars
