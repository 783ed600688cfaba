SELECT *, close / nullif(lag(close) OVER (PARTITION BY bar_size, symbol ORDER BY period_start), 0) - 1 AS period_return
FROM (
    SELECT bar_size, symbol, date_trunc(unit, date)::DATE AS period_start, max(date) AS last_date,
           last(close ORDER BY date) AS close, max(high) AS high, min(low) AS low,
           first(open ORDER BY date) AS open, sum(volume)::BIGINT AS volume
    FROM (SELECT *, unnest(['1wk', '1mo']) AS bar_size, unnest(['week', 'month']) AS unit FROM {complete_daily_bars})
    GROUP BY ALL
)
