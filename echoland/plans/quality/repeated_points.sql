WITH different AS (
    SELECT split, file_name, count(*) AS different_points
    FROM (SELECT DISTINCT * EXCLUDE (point_id, landed_at) FROM lidar_points)
    GROUP BY ALL
)
SELECT split, file_name, count(*) AS points, count(*) - min(different_points) AS repeated_points
FROM lidar_points
JOIN different USING (split, file_name)
GROUP BY split, file_name
