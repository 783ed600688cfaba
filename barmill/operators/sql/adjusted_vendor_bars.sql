SELECT symbol, date, coalesce(adj_close, close) AS close, high * scale AS high, low * scale AS low,
       open * scale AS open, volume
FROM (SELECT *, if(adj_close IS NULL, 1, adj_close / nullif(close, 0)) AS scale FROM {latest_deliveries})
