WITH series_rows AS (
    SELECT symbol, date, run_date, close, symbol AS series, date AS place
    FROM {latest_deliveries}
    WHERE close + high + low + open + volume IS NOT NULL
)
SELECT * FROM {curated_indicators}
