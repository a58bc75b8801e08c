SELECT
    app_id,
    date_trunc('minute', finished_at) AS minute_start,
    count(*) AS tasks,
    count(*) FILTER (status <> 'SUCCESS') AS unsuccessful_tasks,
    coalesce(sum(run_ms), 0)::BIGINT AS run_ms,
    coalesce(sum(cpu_ms), 0)::BIGINT AS cpu_ms,
    coalesce(sum(scanned.byte_count), 0)::BIGINT AS bytes_read
FROM (SELECT DISTINCT * FROM task_records)
WHERE finished_at IS NOT NULL
GROUP BY app_id, minute_start
