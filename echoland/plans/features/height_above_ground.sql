SELECT
    point_id,
    trunc(x / 5)::BIGINT AS cx,
    trunc(y / 5)::BIGINT AS cy,
    min(z) OVER (PARTITION BY cx, cy) AS ground_z,
    z - ground_z AS height_above_ground
FROM ${positioned_points}
