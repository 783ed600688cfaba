WITH outcomes AS (
    SELECT symbol, date, lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) / nullif(close, 0) - 1 AS outcome
    FROM {complete_daily_bars}
), ranked AS (
    SELECT feature, date,
           rank() OVER (PARTITION BY feature, date ORDER BY value)
           + (count(*) OVER (PARTITION BY feature, date, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY feature, date ORDER BY outcome)
           + (count(*) OVER (PARTITION BY feature, date, outcome) - 1) / 2 AS y
    FROM {momentum_values} JOIN outcomes USING (symbol, date)
    WHERE value IS NOT NULL AND outcome IS NOT NULL
)
SELECT feature, date, count(*) AS symbol_count, if(min(x) = max(x) OR min(y) = max(y), NULL, corr(x, y)) AS ic
FROM ranked
GROUP BY feature, date
HAVING count(*) >= 3
