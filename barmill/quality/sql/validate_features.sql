WITH counts AS (
    SELECT symbol, count(*) AS n,
           [0, 0, 0, 0, 0, count(*) FILTER (bar_number > 20 AND mom_5d IS NULL),
            count(*) FILTER (bar_number > 20 AND mom_10d IS NULL),
            count(*) FILTER (bar_number > 20 AND mom_20d IS NULL),
            count(*) FILTER (atr_14d <= 0), 0, count(*) FILTER (day_of_week > 5), NULL] AS per_rule
    FROM {daily_features}
    GROUP BY symbol
)
SELECT symbol, rule_index, column_name, coalesce(unexpected_count = 0, n <= 20000) AS success, unexpected_count
FROM (
    SELECT *, unnest(range(12))::INT AS rule_index, unnest(per_rule) AS unexpected_count,
           unnest(['date', 'day_of_week', 'ema_9', 'ema_20', 'macd_line', 'mom_5d', 'mom_10d', 'mom_20d', 'atr_14d',
                   'rsi_14d', 'day_of_week', NULL]) AS column_name
    FROM counts
)
