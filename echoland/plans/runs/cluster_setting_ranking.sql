SELECT *, (rank() OVER (PARTITION BY percentage ORDER BY median_elapsed_ms))::INT AS place
FROM (
    SELECT
        percentage,
        num_executors,
        num_cores,
        count(*) AS runs,
        median(elapsed_time::DOUBLE) AS median_elapsed_ms,
        avg(elapsed_time / 1000 * num_executors * num_cores) AS mean_core_seconds,
        avg(test_accuracy) AS mean_test_accuracy
    FROM ${timed_runs}
    GROUP BY ALL
)
