WITH splits AS (
    SELECT symbol, ex_date, last(ratio ORDER BY action_id) AS ratio
    FROM corporate_actions
    WHERE kind = 'split' AND ex_date IS NOT NULL AND ratio > 0 AND NOT isnan(ratio)
    GROUP BY ALL
)
SELECT symbol, date, factor, close / factor AS close, high / factor AS high, low / factor AS low,
       open / factor AS open, volume * factor AS volume
FROM (
    SELECT *,
           coalesce((SELECT product(ratio) FROM splits WHERE symbol = bar.symbol AND ex_date > bar.date), 1) AS factor
    FROM {distinct_daily_bars} AS bar
)
