SELECT symbol, date, mom_20d, rank() OVER (PARTITION BY date ORDER BY mom_20d DESC) AS momentum_rank,
       (10 * (momentum_rank - 1) // count(*) OVER (PARTITION BY date) + 1)::INT AS decile,
       if(sector IS NULL, NULL, mom_20d - median(mom_20d) OVER (PARTITION BY date, sector)) AS sector_excess
FROM {daily_features} LEFT JOIN instruments USING (symbol)
WHERE mom_20d IS NOT NULL
