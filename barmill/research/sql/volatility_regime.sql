SELECT symbol, date,
       if(count(*) OVER w20 = 20, stddev_samp(log_return) OVER w20 * sqrt(252), NULL) AS vol_20,
       if(count(*) OVER w120 = 120, stddev_samp(log_return) OVER w120 * sqrt(252), NULL) AS vol_120,
       CASE WHEN vol_120 IS NULL THEN NULL WHEN vol_20 > 1.25 * vol_120 THEN 'high'
            WHEN vol_20 < 0.75 * vol_120 THEN 'low' ELSE 'normal' END AS regime
FROM {daily_log_returns}
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       w120 AS (PARTITION BY symbol ORDER BY date ROWS 119 PRECEDING)
