SELECT * FROM {distinct_daily_bars} WHERE close + high + low + open + volume IS NOT NULL
