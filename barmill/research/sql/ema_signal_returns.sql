WITH series_rows AS (
    SELECT *, close AS high, close AS low, symbol AS series, date AS place FROM {positive_daily_closes}
), positions AS (
    SELECT symbol, date, ln(close / previous) AS log_return,
           coalesce(lag(ema_9 - ema_20 > 1e-6) OVER (PARTITION BY symbol ORDER BY date), false) AS held
    FROM {price_features}
), account AS (
    SELECT *, held AND NOT lag(held) OVER along AS entered, sum(if(held, log_return, 0)) OVER along AS balance
    FROM positions
    WINDOW along AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, count(*) FILTER (held) AS bars_held, count(*) FILTER (entered) AS entries,
       sum(log_return) AS hold_return, last(balance ORDER BY date) AS signal_return, max(peak - balance) AS max_drawdown
FROM (SELECT *, max(balance) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM account)
GROUP BY symbol
HAVING count(log_return) > 0
