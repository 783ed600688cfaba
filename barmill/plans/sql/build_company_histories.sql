WITH symbols AS MATERIALIZED (SELECT * FROM {resolve_symbol_renames}),
bars AS (
    SELECT coalesce(current_symbol, symbol) AS company, date, symbol AS source_symbol, close
    FROM {complete_daily_bars} JOIN symbols USING (symbol)
    WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY company, date ORDER BY hops, symbol) = 1
),
events AS (
    SELECT coalesce(current_symbol, symbol) AS company, kind, ex_date, last(size ORDER BY action_id) AS size
    FROM (SELECT *, CASE kind WHEN 'split' THEN ratio WHEN 'dividend' THEN amount END AS size FROM corporate_actions)
    LEFT JOIN symbols USING (symbol)
    WHERE ex_date IS NOT NULL AND size > 0 AND NOT isnan(size)
    GROUP BY ALL
),
multipliers AS (
    SELECT events.company, ex_date, if(kind = 'split', 1 / size, 1 - size / close) AS multiplier
    FROM events ASOF LEFT JOIN bars ON events.company = bars.company AND ex_date > date
),
factored AS (
    SELECT *, coalesce((SELECT product(multiplier) FROM multipliers
                        WHERE company = bars.company AND ex_date > bars.date AND multiplier > 0), 1) AS factor
    FROM bars
)
SELECT *, close / lag(close, 20) OVER (PARTITION BY company ORDER BY date) - 1 AS mom_20d
FROM (SELECT company, date, source_symbol, factor, close * factor AS close FROM factored)
