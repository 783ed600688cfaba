SELECT trade_id, symbol,
       if(price IS NULL, NULL, list_reduce(prices, lambda s, x: 0.99e0 * s + x) * 0.01e0 / (1 - 0.99e0 ^ len(prices)))
           AS ewm_adjusted,
       if(price IS NULL, NULL, list_reduce(prices, lambda s, x: 0.99e0 * s + 0.01e0 * x)) AS ewm_recursive
FROM (
    SELECT *, list(price) FILTER (price IS NOT NULL)
                  OVER (PARTITION BY symbol ORDER BY traded_at, trade_id ROWS UNBOUNDED PRECEDING) AS prices
    FROM (SELECT DISTINCT trade_id, symbol, traded_at, if(isnan(price), NULL, price) AS price
          FROM trades WHERE symbol IS NOT NULL AND traded_at IS NOT NULL)
)
