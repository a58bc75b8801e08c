WITH placed AS ${gridded_points},
cells AS (SELECT cx, cy, count(*) AS points FROM placed GROUP BY ALL),
looks AS (SELECT *, unnest(${square_shifts}, recursive := true) FROM cells)
SELECT
    looks.cx,
    looks.cy,
    points,
    count(*) AS block_points,
    coalesce(stddev_samp(z), 0) AS block_z_std,
    max(z) - min(z) AS block_z_range,
    block_z_std / (block_z_range + 0.01) AS block_roughness
FROM looks
JOIN placed ON placed.cx = looks.cx + dx AND placed.cy = looks.cy + dy
GROUP BY looks.cx, looks.cy, points
