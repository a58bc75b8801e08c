SELECT
    point_id,
    trunc(x / 2)::BIGINT AS cx,
    trunc(y / 2)::BIGINT AS cy,
    count(*) OVER cell AS local_density,
    coalesce(stddev_samp(z) OVER cell, 0) AS local_z_std,
    max(z) OVER cell - min(z) OVER cell AS local_z_range,
    coalesce(local_z_std / (local_z_range + 0.01), 0) AS roughness
FROM ${positioned_points}
WINDOW cell AS (PARTITION BY cx, cy)
