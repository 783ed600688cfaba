WITH returns AS (SELECT * FROM {daily_log_returns} JOIN instruments USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.peer_group, count(*) AS shared_days,
       if(min(a.log_return) = max(a.log_return) OR min(b.log_return) = max(b.log_return), NULL,
          corr(a.log_return, b.log_return)) AS correlation
FROM returns AS a JOIN returns AS b ON a.peer_group = b.peer_group AND a.date = b.date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.peer_group
HAVING count(*) >= 60
