WITH placed AS (
    SELECT *, trunc(x / 5)::BIGINT AS cx, trunc(y / 5)::BIGINT AS cy, trunc(z / 5)::BIGINT AS cz
    FROM ${located_points}
),
cubes AS (SELECT cx, cy, cz, count(*) AS points FROM placed GROUP BY ALL),
looks AS (SELECT *, unnest(${square_shifts}, recursive := true) FROM placed)
SELECT point_id, x, y, z
FROM looks
JOIN cubes ON cubes.cx = looks.cx + dx AND cubes.cy = looks.cy + dy
WHERE abs(cubes.cz - looks.cz) <= 1
GROUP BY ALL
HAVING sum(cubes.points) = 1
