SELECT trade_id, symbol, price, median(price) OVER earlier AS median_price
FROM {valid_trades}
WINDOW earlier AS (PARTITION BY symbol ORDER BY traded_at, trade_id ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 21 AND (price > 1.25 * median_price OR price < 0.75 * median_price)
