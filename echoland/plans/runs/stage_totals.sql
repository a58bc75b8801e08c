WITH tasks AS (SELECT DISTINCT * FROM task_records),
stages AS (
    SELECT app_id, floor((epoch_us(max(finished_at)) - epoch_us(min(launched_at))) / 1000) AS span
    FROM tasks
    GROUP BY app_id, stage_no
)
SELECT
    app_id,
    count(DISTINCT stage_no) AS num_stages,
    count(*) AS num_tasks,
    floor((epoch_us(max(finished_at)) - epoch_us(min(launched_at))) / 1000)::BIGINT AS elapsed_ms,
    coalesce(min(spans), 0)::BIGINT AS stage_duration_ms,
    coalesce(sum(run_ms), 0)::BIGINT AS run_ms,
    coalesce(sum(cpu_ms), 0)::BIGINT AS cpu_ms,
    coalesce(sum(gc_ms), 0)::BIGINT AS gc_ms,
    coalesce(sum(spilled_bytes), 0)::BIGINT AS spilled_bytes,
    coalesce(sum(scanned.record_count), 0)::BIGINT AS records_read,
    coalesce(sum(scanned.byte_count), 0)::BIGINT AS bytes_read,
    coalesce(sum(shuffle_read.record_count), 0)::BIGINT AS shuffle_records_read,
    coalesce(sum(shuffle_read.byte_count), 0)::BIGINT AS shuffle_bytes_read,
    coalesce(sum(shuffle_written.record_count), 0)::BIGINT AS shuffle_records_written,
    coalesce(sum(shuffle_written.byte_count), 0)::BIGINT AS shuffle_bytes_written
FROM tasks
JOIN (SELECT app_id, sum(span) AS spans FROM stages GROUP BY app_id) USING (app_id)
GROUP BY app_id
