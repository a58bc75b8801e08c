SELECT
    split,
    cx,
    cy,
    count(*) AS local_density,
    min(z) AS min_z,
    max(z) - min(z) AS local_z_range,
    coalesce(stddev_samp(z), 0) AS local_z_std,
    local_z_std / (local_z_range + 0.01) AS roughness
FROM ${gridded_points}
GROUP BY split, cx, cy
