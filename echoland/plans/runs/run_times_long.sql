SELECT
    log_path, row_no, step, step_seconds,
    num_executors, num_cores, percentage, val_accuracy, test_accuracy
FROM ${run_results_table}
UNPIVOT INCLUDE NULLS (step_seconds FOR step IN (COLUMNS('^time_')))
