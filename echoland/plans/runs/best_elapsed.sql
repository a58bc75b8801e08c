SELECT
    percentage, count(*) OVER (PARTITION BY percentage) AS runs,
    elapsed_time, log_path, num_executors, num_cores
FROM ${run_results_table}
WHERE percentage IS NOT NULL AND elapsed_time > 0
QUALIFY row_number() OVER (PARTITION BY percentage ORDER BY elapsed_time, log_path) = 1
