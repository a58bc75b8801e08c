SELECT
    trunc(x / 5)::BIGINT AS cx,
    trunc(y / 5)::BIGINT AS cy,
    count(*) AS points,
    min(z) AS ground_z,
    max(z) AS surface_z,
    avg(z) FILTER (classification = 2) AS soil_z,
    max(z) FILTER (classification IN (3, 4, 5)) - min(z) AS canopy_height
FROM ${located_points}
GROUP BY cx, cy
