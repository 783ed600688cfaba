SELECT symbol, min(date) AS first_date, max(date) AS last_date, zone, count(*)::INT AS bar_count,
       if(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi
FROM (
    SELECT *, CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold' END AS zone,
           row_number() OVER (PARTITION BY symbol ORDER BY date)
           - row_number() OVER (PARTITION BY symbol, zone ORDER BY date) AS episode
    FROM {curate_bars}
)
WHERE zone IS NOT NULL
GROUP BY symbol, zone, episode
