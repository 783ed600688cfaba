WITH RECURSIVE renames AS (
    SELECT symbol, last(new_symbol ORDER BY ex_date, action_id) AS new_symbol
    FROM corporate_actions
    WHERE kind = 'rename' AND ex_date IS NOT NULL AND new_symbol IS NOT NULL
    GROUP BY symbol
),
symbols AS (SELECT symbol FROM renames UNION SELECT symbol FROM daily_bars),
walks AS (
    SELECT symbol, symbol AS reached, [symbol] AS visited FROM symbols
    UNION ALL
    SELECT walks.symbol, new_symbol, list_append(visited, new_symbol)
    FROM walks JOIN renames ON renames.symbol = reached
    WHERE NOT list_contains(visited, new_symbol)
)
SELECT symbol, reached AS current_symbol, (len(visited) - 1)::INT AS hops,
       (SELECT count(DISTINCT date) FROM daily_bars WHERE symbol = symbols.symbol) AS bar_count
FROM symbols LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT symbol FROM renames)) USING (symbol)
