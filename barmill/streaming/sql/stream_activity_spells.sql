SELECT symbol, min(traded_at) AS first_trade, max(traded_at) AS last_trade, count(*) AS trade_count,
       sum(quantity)::BIGINT AS volume
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY traded_at) AS spell
    FROM (SELECT *,
                 traded_at > lag(traded_at) OVER (PARTITION BY symbol ORDER BY traded_at) + INTERVAL 30 MINUTE AS starts
          FROM {valid_trades})
)
GROUP BY symbol, spell
