SELECT DISTINCT trade_id, symbol, traded_at, reported_at::DATE AS report_date,
       CASE WHEN trade_id NOT IN (SELECT trade_id FROM {valid_trades}) THEN 'rejected'
            WHEN reported_at > traded_at + INTERVAL 10 MINUTE THEN 'late'
            ELSE 'landed' END AS route
FROM trades
