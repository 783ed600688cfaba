WITH series_rows AS (SELECT *, symbol AS series, date AS place FROM {distinct_daily_bars})
SELECT * FROM {price_features}
