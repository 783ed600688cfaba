SELECT *, count(*) OVER (PARTITION BY suite, run_date, symbol) AS attempts
FROM validation_runs
QUALIFY row_number() OVER (PARTITION BY suite, run_date, symbol ORDER BY stored_at DESC, result_id DESC) = 1
