WITH returns AS (SELECT * FROM {daily_log_returns})
SELECT symbol, date,
       CASE WHEN count(*) OVER recent < 60 OR min(market) OVER recent = max(market) OVER recent THEN NULL
            ELSE regr_slope(log_return, market) OVER recent END AS beta,
       CASE WHEN beta IS NULL OR min(log_return) OVER recent = max(log_return) OVER recent THEN NULL
            ELSE corr(log_return, market) OVER recent END AS correlation
FROM returns JOIN (SELECT date, log_return AS market FROM returns WHERE symbol = 'ZZIDX') USING (date)
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
