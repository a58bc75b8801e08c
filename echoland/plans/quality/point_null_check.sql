WITH flags AS (
    SELECT COLUMNS(* EXCLUDE (point_id, split, file_name, landed_at)) IS NULL FROM lidar_points
)
SELECT
    column_name,
    null_count,
    (SELECT count(*) FROM flags WHERE greatest(*COLUMNS(*))) AS rows_with_null,
    (SELECT count(*) FROM flags) AS total_rows
FROM (SELECT coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT FROM flags)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
