SELECT
    split,
    classification::INT AS classification,
    count(*) AS points,
    max(landed_at) AS last_landed_at
FROM lidar_points
GROUP BY ALL
