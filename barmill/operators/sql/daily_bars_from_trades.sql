SELECT symbol, date, last(price ORDER BY traded_at, trade_id) AS close, max(price) AS high, min(price) AS low,
       first(price ORDER BY traded_at, trade_id) AS open, sum(quantity)::BIGINT AS volume,
       count(*) AS trade_count, sum(price * quantity) / sum(quantity) AS vwap
FROM {valid_trades} JOIN trading_days ON date = traded_at::DATE
WHERE traded_at >= opens_at AND traded_at < closes_at
GROUP BY ALL
