SELECT
    log_path,
    row_no,
    percentage,
    num_executors,
    elapsed_time,
    min(elapsed_time) FILTER (num_executors = 8 AND elapsed_time > 0 AND percentage IS NOT NULL)
        OVER (PARTITION BY regexp_extract(log_path, '(?s)(.*)/', 1), percentage) AS baseline_time,
    CASE WHEN elapsed_time > 0 THEN baseline_time / elapsed_time END AS speedup
FROM ${run_results_table}
