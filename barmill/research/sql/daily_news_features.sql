SELECT symbol, date, count(*) AS headline_count, avg(sentiment) AS mean_sentiment,
       (sum(count(*)) OVER (PARTITION BY symbol ORDER BY session RANGE 4 PRECEDING))::BIGINT AS headlines_5d
FROM (SELECT DISTINCT headline_id, published_at, sentiment, unnest(symbols) AS symbol FROM headlines)
ASOF JOIN (SELECT *, row_number() OVER (ORDER BY date) AS session FROM trading_days) ON published_at < closes_at
WHERE symbol IS NOT NULL
GROUP BY symbol, date, session
