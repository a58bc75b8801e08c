SELECT
    classification::INT AS classification,
    CASE classification
        WHEN 1 THEN 'Unclassified'
        WHEN 2 THEN 'Soil'
        WHEN 3 THEN 'Low vegetation'
        WHEN 4 THEN 'Medium vegetation'
        WHEN 5 THEN 'High vegetation'
        WHEN 6 THEN 'Building'
        WHEN 9 THEN 'Water'
        WHEN 17 THEN 'Bridge deck'
        WHEN 64 THEN 'Perennial surface'
        WHEN 66 THEN 'Virtual points'
        WHEN 67 THEN 'Miscellaneous - buildings'
    END AS description,
    count(*) AS points,
    count(*) / sum(count(*)) OVER () AS share
FROM lidar_points
GROUP BY lidar_points.classification
