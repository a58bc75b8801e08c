SELECT
    log_path, row_no, percentage, num_executors, num_cores,
    elapsed_time / 8000 AS elapsed_per_node_s, time_fit / 8 AS fit_per_node_s
FROM ${run_results_table}
