WITH series_rows AS (
    SELECT *, symbol AS series, datetime AS place
    FROM (SELECT symbol, date_trunc('second', traded_at) AS datetime,
                 last(price ORDER BY traded_at, trade_id) AS close, sum(quantity)::BIGINT AS volume
          FROM {valid_trades} GROUP BY ALL)
)
SELECT * FROM {curated_indicators}
