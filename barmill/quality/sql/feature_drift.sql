WITH months AS (
    SELECT feature, date_trunc('month', date)::DATE AS month_start, count(*) AS value_count, list(value) AS pooled
    FROM {momentum_values}
    WHERE value IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT feature, month_start, value_count, bottom,
           (len(list_filter(pooled, lambda x: x >= bottom AND x < top)) + 1) / (value_count + 8) AS share
    FROM (SELECT *, unnest(['-inf'::DOUBLE, -0.25, -0.125, -0.0625, 0, 0.0625, 0.125, 0.25]) AS bottom,
                 unnest([-0.25, -0.125, -0.0625, 0, 0.0625, 0.125, 0.25, 'inf'::DOUBLE]) AS top
          FROM months)
)
SELECT p.feature, p.month_start, p.value_count, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares AS p
LEFT JOIN shares AS q
       ON p.feature = q.feature AND p.bottom = q.bottom AND q.month_start = p.month_start - INTERVAL 1 MONTH
GROUP BY ALL
