SELECT time_bucket(INTERVAL 15 MINUTE, reported_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (copies > 1) AS repeated_rows,
       count(*) FILTER (symbol IS NULL OR traded_at IS NULL OR price IS NULL OR isnan(price)) AS missing_rows,
       count(*) FILTER (price <= 0) AS nonpositive_rows,
       count(*) FILTER (venue NOT IN ('VORX', 'QUELL', 'MIBB', 'OLKD')) AS bad_venue_rows,
       repeated_rows + missing_rows + nonpositive_rows + bad_venue_rows = 0 AS success
FROM (SELECT *, count(*) OVER (PARTITION BY trade_id) AS copies FROM trades)
GROUP BY window_start
