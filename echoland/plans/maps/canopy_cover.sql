SELECT
    trunc(x / 10)::BIGINT AS cx,
    trunc(y / 10)::BIGINT AS cy,
    count(*) AS pulses,
    count(*) FILTER (in_canopy) / count(*) AS canopy_cover,
    avg(height) FILTER (in_canopy) AS mean_canopy_height
FROM (
    SELECT x, y, height, classification IN (3, 4, 5) AND height > 2 AS in_canopy
    FROM ${gridded_points}
    WHERE returnnumber = 1
)
GROUP BY cx, cy
