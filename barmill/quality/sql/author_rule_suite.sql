WITH symbols AS (
    SELECT [false, false, count(DISTINCT datetime) < count(*), false, count(if(isnan(close), NULL, close)) < count(*),
            min(close) <= 0, count(*) > 10000] AS breaks
    FROM intraday_bars
    GROUP BY symbol
)
SELECT *, (SELECT count(*) FROM symbols WHERE breaks[rule_index + 1]) AS failed_symbols
FROM (VALUES (0, 'expect_column_to_exist', 'datetime', NULL, NULL, NULL),
             (1, 'expect_column_values_to_not_be_null', 'datetime', NULL, NULL, NULL),
             (2, 'expect_column_values_to_be_unique', 'datetime', NULL, NULL, NULL),
             (3, 'expect_column_to_exist', 'close', NULL, NULL, NULL),
             (4, 'expect_column_values_to_not_be_null', 'close', NULL, NULL, NULL),
             (5, 'expect_column_values_to_be_between', 'close', 0e0, NULL, true),
             (6, 'expect_table_row_count_to_be_between', NULL, 1e0, 1e4, NULL))
    AS rules(rule_index, rule_type, column_name, min_value, max_value, strict_min)
