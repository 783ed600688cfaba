WITH bars AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month_start, coalesce(sector, 'unknown') AS own_sector, close,
           volume, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous,
           sum(volume) OVER (PARTITION BY symbol, month_start) AS month_volume
    FROM {complete_daily_bars} LEFT JOIN instruments USING (symbol)
)
SELECT month_start, if(own_sector IS NULL, 'market', 'sector') AS level, coalesce(own_sector, 'all') AS sector,
       count(DISTINCT symbol) AS symbol_count, count(*) AS bar_count, sum(close * volume) AS turnover,
       count(*) FILTER (close > previous) AS advances, count(*) FILTER (close < previous) AS declines,
       first(symbol ORDER BY month_volume DESC, symbol) AS top_symbol
FROM bars
GROUP BY GROUPING SETS ((month_start, own_sector), (month_start))
