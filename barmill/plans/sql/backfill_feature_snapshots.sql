WITH known AS (
    SELECT snapshot, delivery.*
    FROM (SELECT DISTINCT run_date AS snapshot FROM vendor_bars)
    JOIN {distinct_deliveries} AS delivery ON run_date <= snapshot
    QUALIFY run_date = max(run_date) OVER (PARTITION BY snapshot, symbol, date)
),
series_rows AS (
    SELECT *, (snapshot, symbol) AS series, date AS place
    FROM known
    WHERE close + high + low + open + volume IS NOT NULL
)
SELECT snapshot AS run_date, symbol, bar_number AS bar_count, date, close, ema_9, mom_20d
FROM {price_features}
QUALIFY date = max(date) OVER (PARTITION BY series)
