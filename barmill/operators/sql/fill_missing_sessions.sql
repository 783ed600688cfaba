WITH sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS session FROM trading_days),
bars AS (SELECT * FROM {complete_daily_bars} JOIN sessions USING (date)),
wanted AS (
    SELECT symbol, date, session
    FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ALL)
    JOIN sessions ON date BETWEEN first_date AND last_date
)
SELECT symbol, date, close, if(stale = 0, high, close) AS high, if(stale = 0, low, close) AS low,
       if(stale = 0, open, close) AS open, if(stale = 0, volume, 0) AS volume, stale::INT AS sessions_stale
FROM (
    SELECT wanted.*, close, high, low, open, volume, wanted.session - bars.session AS stale
    FROM wanted ASOF JOIN bars ON wanted.symbol = bars.symbol AND wanted.date >= bars.date
)
