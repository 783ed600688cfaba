SELECT symbol, date, (row_number() OVER by_run)::INT AS version, run_date AS valid_from,
       lead(run_date) OVER by_run AS valid_to, adj_close, close, high, low, open, volume
FROM (
    SELECT *, [adj_close, close, high, low, open, volume] AS content
    FROM {distinct_deliveries}
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY symbol, date ORDER BY run_date)
)
WINDOW by_run AS (PARTITION BY symbol, date ORDER BY run_date)
