SELECT
    app_id,
    stage_no,
    count(*) AS tasks,
    median_ms,
    max(run_ms) AS max_ms,
    first(task_id ORDER BY run_ms DESC, task_id) AS slowest_task_id,
    max_ms / nullif(median_ms, 0) AS skew,
    count(*) FILTER (run_ms > 2 * median_ms) AS stragglers
FROM (
    SELECT *, median(run_ms::DOUBLE) OVER (PARTITION BY app_id, stage_no) AS median_ms
    FROM (SELECT DISTINCT * FROM task_records)
    WHERE status = 'SUCCESS' AND run_ms IS NOT NULL
)
GROUP BY app_id, stage_no, median_ms
