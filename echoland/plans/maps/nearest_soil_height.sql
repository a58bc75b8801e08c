WITH placed AS (
    SELECT
        point_id, z, classification,
        round(x * 100)::BIGINT AS east, round(y * 100)::BIGINT AS north,
        floor(east / 500)::BIGINT AS cx, floor(north / 500)::BIGINT AS cy
    FROM ${located_points}
),
others AS (FROM placed WHERE classification IS DISTINCT FROM 2),
nearest AS (
    SELECT
        looks.point_id,
        (looks.east - soil.east) ** 2 + (looks.north - soil.north) ** 2 AS squared,
        soil.z AS soil_z
    FROM (SELECT *, unnest(${square_shifts}, recursive := true) FROM others) AS looks
    JOIN placed AS soil ON soil.cx = looks.cx + dx AND soil.cy = looks.cy + dy
    WHERE soil.classification = 2 AND squared <= 500 * 500
    QUALIFY row_number() OVER (PARTITION BY looks.point_id ORDER BY squared, soil.z) = 1
)
SELECT point_id, sqrt(squared) / 100 AS distance_m, soil_z, z - soil_z AS height
FROM others
LEFT JOIN nearest USING (point_id)
