SELECT symbol, datetime, count(*) AS trade_count, count(high) > 0 AS has_bar,
       if(has_bar, count(*) FILTER (price - high > 0.005 OR low - price > 0.005), NULL) AS outside_count
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, traded_at) AS datetime FROM {valid_trades})
LEFT JOIN {complete_intraday_bars} USING (symbol, datetime)
GROUP BY symbol, datetime
