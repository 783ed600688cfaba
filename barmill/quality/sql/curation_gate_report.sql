WITH symbols AS (
    SELECT run_name,
           (count(DISTINCT date) < count(*))::INT + bool_or(close IS NULL OR isnan(close))::INT
           + bool_or((close <= 0) IS TRUE)::INT + (count(*) > 10000)::INT AS failed
    FROM (SELECT 'raw' AS run_name, * FROM daily_bars UNION ALL SELECT 'curated', * FROM {complete_daily_bars})
    GROUP BY run_name, symbol
    UNION ALL
    SELECT 'curated', 1 FROM (SELECT symbol FROM daily_bars EXCEPT SELECT symbol FROM {complete_daily_bars})
)
SELECT 'curated_bars' AS suite, run_name, count(failed) AS symbols_checked,
       count(*) FILTER (failed > 0) AS symbols_failed, 7 * count(failed) AS rules_evaluated,
       coalesce(sum(7 - failed), 0)::BIGINT AS rules_passed, coalesce(sum(failed), 0)::BIGINT AS rules_failed,
       100 * avg(7 - failed) / 7 AS success_percent, coalesce(max(failed) = 0, false) AS success
FROM (VALUES ('raw'), ('curated')) AS runs(run_name) LEFT JOIN symbols USING (run_name)
GROUP BY run_name
