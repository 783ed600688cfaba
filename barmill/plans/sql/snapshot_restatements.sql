WITH runs AS (
    SELECT run_date AS snapshot, lag(run_date) OVER (ORDER BY run_date) AS previous_run_date
    FROM (SELECT DISTINCT run_date FROM vendor_bars)
),
known AS (
    SELECT snapshot, delivery.*, if(adj_close IS NULL, 1, adj_close / nullif(close, 0)) AS scale
    FROM runs JOIN {distinct_deliveries} AS delivery ON run_date <= snapshot
    QUALIFY run_date = max(run_date) OVER (PARTITION BY snapshot, symbol, date)
),
series_rows AS (
    SELECT *, (snapshot, symbol) AS series, date AS place
    FROM (SELECT snapshot, symbol, date, coalesce(adj_close, close) AS close, high * scale AS high,
                 low * scale AS low, open * scale AS open, volume
          FROM known)
    WHERE close + high + low + open + volume IS NOT NULL
),
features AS MATERIALIZED (SELECT * FROM {price_features}),
newer AS (SELECT * FROM features JOIN runs USING (snapshot) WHERE date <= previous_run_date),
older AS (
    SELECT runs.*, features.* EXCLUDE (snapshot)
    FROM features JOIN runs ON features.snapshot = previous_run_date
    WHERE date <= previous_run_date
)
SELECT snapshot AS run_date, symbol, previous_run_date,
       count(*) FILTER (o.close IS NULL) AS added_bars, count(*) FILTER (n.close IS NULL) AS removed_bars,
       count(*) FILTER (greatest(abs(n.close - o.close), abs(n.high - o.high), abs(n.low - o.low),
                                 abs(n.open - o.open)) > 1e-6 OR n.volume != o.volume) AS revised_bars,
       count(*) FILTER (n.close + o.close IS NOT NULL
                        AND (greatest(abs(n.ema_9 - o.ema_9), abs(n.mom_20d - o.mom_20d)) > 1e-6
                             OR (n.mom_20d IS NULL) != (o.mom_20d IS NULL))) AS restated_bars,
       coalesce(max(abs(n.ema_9 - o.ema_9)), 0) AS max_ema_9_change,
       coalesce(max(abs(n.mom_20d - o.mom_20d)), 0) AS max_mom_20d_change
FROM newer AS n FULL JOIN older AS o USING (snapshot, previous_run_date, symbol, date)
GROUP BY 1, 2, 3
HAVING added_bars + removed_bars + revised_bars + restated_bars > 0
