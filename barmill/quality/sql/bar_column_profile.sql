SELECT year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(number) AS nan_count, count(DISTINCT number) AS distinct_count, min(number) AS min_value,
       max(number) AS max_value, avg(number) AS mean_value, median(number) AS median_value
FROM (
    SELECT *, if(isnan(cell), NULL, cell) AS number
    FROM (SELECT year(date)::INT AS year, unnest(['close', 'high', 'low', 'open', 'volume']) AS column_name,
                 unnest([close, high, low, open, volume]) AS cell
          FROM daily_bars)
)
GROUP BY ALL
