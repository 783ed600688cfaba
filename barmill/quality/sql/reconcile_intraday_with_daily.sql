WITH intraday AS (
    SELECT symbol, datetime::DATE AS date, last(close ORDER BY datetime) AS intraday_close,
           sum(volume)::BIGINT AS intraday_volume
    FROM {complete_intraday_bars}
    GROUP BY ALL
), daily AS (
    SELECT symbol, date, close AS daily_close, volume AS daily_volume
    FROM {complete_daily_bars}
    WHERE symbol IN (SELECT symbol FROM intraday) AND date IN (SELECT date FROM intraday)
)
SELECT symbol, date, intraday_close, daily_close, intraday_volume, daily_volume,
       CASE WHEN daily_close IS NULL THEN 'no_daily'
            WHEN intraday_close IS NULL THEN 'no_intraday'
            WHEN abs(intraday_close - daily_close) > abs(daily_close) / 1000 THEN 'close_differs'
            WHEN 10 * abs(intraday_volume - daily_volume) > abs(daily_volume) THEN 'volume_differs'
            ELSE 'ok' END AS status
FROM intraday FULL JOIN daily USING (symbol, date)
