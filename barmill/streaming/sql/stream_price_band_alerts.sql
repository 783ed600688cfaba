SELECT trade_id, trade.symbol, price, close AS prev_close, atr_14d
FROM {valid_trades} AS trade
ASOF JOIN {daily_features} AS bar ON trade.symbol = bar.symbol AND traded_at::DATE > date
WHERE atr_14d > 0 AND abs(price - close) > 3 * atr_14d + 1e-9
