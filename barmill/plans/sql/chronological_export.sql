SELECT row_number() OVER (ORDER BY date, symbol) AS position, * FROM {distinct_daily_bars}
