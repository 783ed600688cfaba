SELECT bar_size, symbol, time_bucket(width, bar.datetime) AS datetime, last(close ORDER BY bar.datetime) AS close,
       max(high) AS high, min(low) AS low, first(open ORDER BY bar.datetime) AS open,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['15m', '1h', '1d']) AS bar_size, to_minutes(unnest([15, 60, 1440])) AS width
      FROM {complete_intraday_bars}) AS bar
GROUP BY ALL
