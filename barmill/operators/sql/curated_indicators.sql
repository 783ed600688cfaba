-- Reads series_rows(series, place, close, ...), which the including statement defines.
SELECT * EXCLUDE (series, place, change, n, gain, loss, smoothed),
       CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END AS rsi,
       if(n < 20, NULL, smoothed) AS ema_20
FROM (
    SELECT *, count(*) OVER so_far AS n,
           list_reduce(list(greatest(change, 0)) OVER so_far, lambda mean, x: mean + (x - mean) / 14) AS gain,
           list_reduce(list(greatest(-change, 0)) OVER so_far, lambda mean, x: mean + (x - mean) / 14) AS loss,
           list_reduce(list(close) OVER so_far, lambda mean, x: mean + (x - mean) * 2 / 21) AS smoothed
    FROM (SELECT *, coalesce(close - lag(close) OVER (PARTITION BY series ORDER BY place), 0) AS change
          FROM series_rows)
    WINDOW so_far AS (PARTITION BY series ORDER BY place ROWS UNBOUNDED PRECEDING)
)
