SELECT suite, run_date, sum(attempts)::BIGINT AS attempts, count(*) AS symbols_checked,
       count(*) FILTER (n = 0 OR passed < n) AS symbols_failed, sum(n)::BIGINT AS rules_evaluated,
       sum(passed)::BIGINT AS rules_passed, sum(n - passed)::BIGINT AS rules_failed,
       100 * sum(passed) / nullif(sum(n), 0) AS success_percent, symbols_failed = 0 AS success
FROM (SELECT *, coalesce(len(outcomes), 0) AS n,
             coalesce(len(list_filter(outcomes, lambda outcome: outcome.success)), 0) AS passed
      FROM {final_attempts})
GROUP BY suite, run_date
