WITH sized AS (
    SELECT *, trunc(x / grid_size)::BIGINT AS cx, trunc(y / grid_size)::BIGINT AS cy
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS grid_size FROM ${located_points})
),
occupied AS (
    SELECT
        grid_size,
        count(*) AS points,
        coalesce(stddev_samp(z), 0) / (max(z) - min(z) + 0.01) AS roughness
    FROM sized
    GROUP BY grid_size, cx, cy
),
soil AS (
    SELECT grid_size, avg(height) AS mean_height
    FROM (SELECT *, z - min(z) OVER (PARTITION BY grid_size, cx, cy) AS height FROM sized)
    WHERE classification = 2
    GROUP BY grid_size
)
SELECT
    grid_size,
    count(points) AS cells,
    count(*) FILTER (points = 1) AS single_point_cells,
    max(points) AS max_density,
    max(mean_height) AS soil_mean_height,
    avg(roughness) AS mean_roughness
FROM unnest([1, 2, 5, 10, 20]) AS sizes(grid_size)
LEFT JOIN occupied USING (grid_size)
LEFT JOIN soil USING (grid_size)
GROUP BY grid_size
