SELECT symbol, time_bucket(INTERVAL 5 MINUTE, traded_at) AS datetime,
       last(price ORDER BY traded_at, trade_id) AS close, max(price) AS high, min(price) AS low,
       first(price ORDER BY traded_at, trade_id) AS open, sum(quantity)::BIGINT AS volume
FROM {valid_trades}
GROUP BY ALL
