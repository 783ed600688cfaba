-- Reads series_rows(series, place, date, close, high, low, ...), which the including statement defines.
WITH first_pass AS (
    SELECT *, row_number() OVER along AS bar_number, lag(close) OVER along AS previous,
           list(close) FILTER (close IS NOT NULL) OVER so_far AS closes,
           close / nullif(lag(close, 5) OVER along, 0) - 1 AS mom_5d,
           close / nullif(lag(close, 10) OVER along, 0) - 1 AS mom_10d,
           close / nullif(lag(close, 20) OVER along, 0) - 1 AS mom_20d,
           isodow(date)::TINYINT AS day_of_week, month(date)::TINYINT AS month,
           (month(date) IS DISTINCT FROM month(lead(date) OVER along))::TINYINT AS is_month_end
    FROM series_rows
    WINDOW along AS (PARTITION BY series ORDER BY place),
           so_far AS (PARTITION BY series ORDER BY place ROWS UNBOUNDED PRECEDING)
), averages AS (
    SELECT * EXCLUDE (closes), if(close IS NULL, NULL, len(closes)) AS n,
           greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range,
           list_reduce(closes, lambda s, x: s * 8 / 10 + x, 0e0) * (2 / 10) / (1 - (8 / 10) ^ n) AS ema_9,
           list_reduce(closes, lambda s, x: s * 19 / 21 + x, 0e0) * (2 / 21) / (1 - (19 / 21) ^ n) AS ema_20,
           list_reduce(closes, lambda s, x: s * 11 / 13 + x, 0e0) * (2 / 13) / (1 - (11 / 13) ^ n)
           - list_reduce(closes, lambda s, x: s * 25 / 27 + x, 0e0) * (2 / 27) / (1 - (25 / 27) ^ n) AS macd_line
    FROM first_pass
)
SELECT *, if(count(true_range) OVER recent = 14, avg(true_range) OVER recent, NULL) AS atr_14d,
       if(bar_number < 14, NULL, 100 * sum(greatest(close - previous, 0)) OVER recent
                                 / nullif(sum(abs(close - previous)) OVER recent, 0)) AS rsi_14d,
       list_reduce(list(macd_line) FILTER (close IS NOT NULL) OVER so_far, lambda s, x: s * 8 / 10 + x, 0e0)
       * (2 / 10) / (1 - (8 / 10) ^ n) AS macd_signal,
       macd_line - macd_signal AS macd_hist
FROM averages
WINDOW recent AS (PARTITION BY series ORDER BY place ROWS 13 PRECEDING),
       so_far AS (PARTITION BY series ORDER BY place ROWS UNBOUNDED PRECEDING)
