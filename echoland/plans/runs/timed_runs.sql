FROM ${run_results_table}
WHERE percentage > 0 AND num_executors > 0 AND num_cores > 0 AND elapsed_time > 0
