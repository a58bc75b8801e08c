SELECT
    log_path,
    row_no,
    round_even(100 * percentage, 0)::HUGEINT || '%' AS sampling,
    num_executors::BIGINT * num_cores AS total_cores,
    executor_run_time / 1000 AS executor_run_s,
    num_tasks * (elapsed_time / 1000) AS task_capacity_s,
    executor_cpu_time / nullif(executor_run_time, 0) AS cpu_utilization,
    executor_run_s / nullif(task_capacity_s, 0) AS parallelism_efficiency,
    elapsed_time / 1000 / nullif(num_executors, 0) AS elapsed_per_executor_s,
    elapsed_time / 1000 / nullif(total_cores, 0) AS elapsed_per_core_s,
    time_fit / nullif(num_executors, 0) AS fit_per_executor_s,
    elapsed_time / nullif(sum(elapsed_time) OVER (), 0) AS elapsed_share
FROM ${run_results_table}
