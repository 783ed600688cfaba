SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS bar_count, close,
       sum(volume)::BIGINT AS volume, bool_or(date = newest) AS ongoing
FROM (
    SELECT *, max(date) OVER (PARTITION BY symbol) AS newest,
           row_number() OVER (PARTITION BY symbol ORDER BY date)
           - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS stretch
    FROM {complete_daily_bars}
)
GROUP BY symbol, close, stretch
HAVING count(*) >= 5
