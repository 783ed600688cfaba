WITH counts AS (
    SELECT symbol, count(*) AS n,
           [0, 0, 0, 0, 0, count(*) - count(mom_5d), count(*) - count(mom_10d), count(*) - count(mom_20d),
            count(*) FILTER (atr_14d <= 0), 0, count(*), NULL] AS per_rule
    FROM {daily_features}
    GROUP BY symbol
)
SELECT symbol, rule_index, coalesce(unexpected_count = 0, n <= 20000) AS success, unexpected_count
FROM (SELECT *, unnest(range(12))::INT AS rule_index, unnest(per_rule) AS unexpected_count FROM counts)
