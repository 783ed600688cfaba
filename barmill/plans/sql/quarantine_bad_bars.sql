SELECT symbol, date,
       concat_ws(',', if(close + high + low + open + volume IS NULL, 'incomplete', NULL),
                 if(close <= 0 OR high <= 0 OR low <= 0 OR open <= 0, 'nonpositive_price', NULL),
                 if(high < low, 'high_below_low', NULL),
                 if(open > high OR close > high OR open < low OR close < low, 'outside_range', NULL),
                 if(volume < 0, 'negative_volume', NULL)) AS reasons
FROM {distinct_daily_bars}
WHERE reasons != ''
