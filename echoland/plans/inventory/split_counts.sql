SELECT *, files / sum(files) OVER () AS file_share, points / sum(points) OVER () AS point_share
FROM (
    SELECT split, count(DISTINCT file_name) AS files, count(*) AS points
    FROM lidar_points
    GROUP BY split
)
