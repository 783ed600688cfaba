SELECT DISTINCT * FROM intraday_bars WHERE NOT isnan(close + high + low + open + volume)
