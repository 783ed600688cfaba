SELECT DISTINCT *
FROM trades
WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND price > 0 AND NOT isnan(price) AND quantity > 0
