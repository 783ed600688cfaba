SELECT trade_id, date AS feature_date, ema_9, mom_20d
FROM (SELECT DISTINCT * FROM trades) AS trade
ASOF LEFT JOIN {daily_features} AS bar ON trade.symbol = bar.symbol AND traded_at::DATE > date
