WITH extents AS (
    SELECT
        split, file_name, count(*) AS found,
        min(x) AS min_x, max(x) AS max_x,
        min(y) AS min_y, max(y) AS max_y,
        min(z) AS min_z, max(z) AS max_z
    FROM ${located_points}
    GROUP BY ALL
),
files AS (
    SELECT
        split, file_name, count(*) AS points,
        min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM lidar_points
    GROUP BY ALL
)
SELECT
    split, file_name, points, coalesce(found, 0) AS located_points,
    min_x, max_x, min_y, max_y, min_z, max_z,
    found / nullif((max_x - min_x) * (max_y - min_y), 0) AS density,
    first_landed_at, last_landed_at
FROM files
LEFT JOIN extents USING (split, file_name)
