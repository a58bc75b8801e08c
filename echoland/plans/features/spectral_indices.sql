SELECT
    point_id,
    (infrared::DOUBLE - red) / (infrared::DOUBLE + red + 0.001) AS ndvi,
    green / (red::DOUBLE + 0.001) AS green_red_ratio,
    (green::DOUBLE - infrared) / (green::DOUBLE + infrared + 0.001) AS ndwi
FROM lidar_points
