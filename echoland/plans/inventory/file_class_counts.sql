SELECT
    split,
    file_name,
    classification::INT AS classification,
    count(*) AS points,
    count(*) / sum(count(*)) OVER (PARTITION BY split, file_name) AS share
FROM lidar_points
GROUP BY split, file_name, lidar_points.classification
