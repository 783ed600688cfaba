SELECT symbol, date, close / previous AS move,
       CASE WHEN EXISTS (SELECT 1 FROM corporate_actions
                         WHERE symbol = bar.symbol AND kind = 'split' AND ex_date > previous_date AND ex_date <= date)
                THEN 'split'
            WHEN later / previous BETWEEN 0.75 AND 1.25 THEN 'spike'
            WHEN close / earlier BETWEEN 0.75 AND 1.25 THEN 'recovery'
            ELSE 'unexplained' END AS cause
FROM (
    SELECT *, lag(date) OVER along AS previous_date, lag(close) OVER along AS previous,
           lag(close, 2) OVER along AS earlier, lead(close) OVER along AS later
    FROM {positive_daily_closes}
    WINDOW along AS (PARTITION BY symbol ORDER BY date)
) AS bar
WHERE close / previous NOT BETWEEN 0.75 AND 1.25
