WITH landed AS (SELECT * FROM {adjusted_vendor_bars}),
series_rows AS (
    SELECT *, symbol AS series, date AS place FROM landed WHERE close + high + low + open + volume IS NOT NULL
),
judged AS (
    SELECT symbol, count(*) AS bars, last(ema_9 ORDER BY date) AS ema_9,
           CASE WHEN count(*) > 10000 OR min(close) <= 0 THEN 'failed_curated'
                WHEN max(day_of_week) > 5 OR min(atr_14d) <= 0 THEN 'failed_features'
                ELSE 'published' END AS verdict
    FROM {price_features}
    GROUP BY symbol
)
SELECT symbol, raw_rows, coalesce(bars, 0) AS curated_rows, coalesce(verdict, 'failed_curated') AS outcome,
       if(verdict = 'published', bars, 0) AS published_rows, if(verdict = 'published', ema_9, NULL) AS last_ema_9
FROM (SELECT symbol, count(*) AS raw_rows FROM landed GROUP BY symbol) LEFT JOIN judged USING (symbol)
