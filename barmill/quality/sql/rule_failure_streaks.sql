WITH outcomes AS (
    SELECT suite, symbol, run_date, generate_subscripts(outcomes, 1)::INT - 1 AS rule_index, unnest(outcomes) AS outcome
    FROM {final_attempts}
), numbered AS (
    SELECT *,
           count(*) FILTER (outcome.success) OVER (PARTITION BY suite, symbol, rule_index ORDER BY run_date) AS streak,
           max(run_date) OVER (PARTITION BY suite, symbol, rule_index) AS newest
    FROM outcomes
)
SELECT suite, symbol, rule_index, min(run_date) AS first_run, max(run_date) AS last_run, count(*)::INT AS runs,
       bool_or(run_date = newest) AS still_failing
FROM numbered
WHERE outcome.success IS NOT TRUE
GROUP BY suite, symbol, rule_index, streak
HAVING count(*) >= 2
