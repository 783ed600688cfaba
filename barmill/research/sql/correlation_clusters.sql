WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM {peer_correlations}
    WHERE correlation >= 0.6
), reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM {daily_log_returns}
    UNION
    SELECT symbol, there FROM reachable JOIN links ON here = member
)
SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size FROM reachable GROUP BY symbol
