SELECT symbol, date,
       if(count(close) OVER w20 = 20, avg(close) OVER w20, NULL) AS sma_20,
       if(count(close) OVER w50 = 50, avg(close) OVER w50, NULL) AS sma_50,
       if(count(close) OVER w200 = 200, avg(close) OVER w200, NULL) AS sma_200,
       if(count(volume) OVER w20 = 20, avg(volume) OVER w20, NULL) AS volume_sma_20
FROM {distinct_daily_bars}
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING),
       w200 AS (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING)
