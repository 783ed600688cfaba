WITH counts AS (
    SELECT symbol, count(*) AS n, count(*) FILTER (copies > 1) AS repeated, count(close) AS closes,
           count(*) FILTER (close <= 0) AS not_positive
    FROM (SELECT symbol, if(isnan(close), NULL, close) AS close, count(*) OVER (PARTITION BY symbol, date) AS copies
          FROM daily_bars)
    GROUP BY symbol
)
SELECT symbol, rule_index, if(rule_index = 6, n <= 10000, coalesce(unexpected = 0, true)) AS success,
       n AS element_count, unexpected AS unexpected_count,
       100 * unexpected / nullif(if(rule_index = 5, closes, n), 0) AS unexpected_percent
FROM (SELECT *, unnest(range(7))::INT AS rule_index,
             unnest([NULL, 0, repeated, NULL, n - closes, not_positive, NULL]) AS unexpected
      FROM counts)
