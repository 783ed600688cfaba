SELECT symbol, date, span,
       list_reduce(list(close) OVER so_far, lambda s, x: s * decay + x) * (1 - decay) / (1 - decay ^ n) AS ema,
       close / nullif(lag(close, span) OVER (PARTITION BY symbol, span ORDER BY date), 0) - 1 AS mom,
       if(n < span, NULL, avg(greatest(high - low, abs(high - previous), abs(low - previous))) OVER recent) AS atr,
       if(n < span, NULL, 100 * sum(greatest(close - previous, 0)) OVER recent
                          / nullif(sum(abs(close - previous)) OVER recent, 0)) AS rsi
FROM (
    SELECT *, (span - 1) / (span + 1) AS decay, row_number() OVER along AS n, lag(close) OVER along AS previous
    FROM (SELECT *, unnest([5, 9, 14, 20, 50, 200]) AS span FROM {complete_daily_bars})
    WINDOW along AS (PARTITION BY symbol, span ORDER BY date)
)
WINDOW so_far AS (PARTITION BY symbol, span ORDER BY date ROWS UNBOUNDED PRECEDING),
       recent AS (PARTITION BY symbol, span ORDER BY date ROWS span - 1 PRECEDING)
