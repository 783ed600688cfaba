SELECT symbol, count(DISTINCT trade_id) AS trade_count, min(reported_at) AS first_reported,
       max(reported_at) AS last_reported,
       (SELECT min(symbol) FROM instruments
        WHERE upper(trim(symbol, ' ')) = upper(trim(trades.symbol, ' '))) AS suggestion
FROM trades
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM instruments)
GROUP BY symbol
