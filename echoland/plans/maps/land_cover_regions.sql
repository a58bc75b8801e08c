WITH RECURSIVE cover AS ${land_cover_raster},
links AS (
    SELECT [own.cx, own.cy] AS cell, [near.cx, near.cy] AS neighbour
    FROM (SELECT *, unnest(${square_shifts}, recursive := true) FROM cover) AS own
    JOIN cover AS near ON near.cx = own.cx + dx AND near.cy = own.cy + dy
    WHERE dx * dy = 0 AND near.classification = own.classification
),
reached AS (
    SELECT cell AS origin, cell FROM links GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (cell) WHERE neighbour > origin
)
SELECT
    corner[1] AS cx, corner[2] AS cy, classification,
    count(*) AS cells, sum(cover.points)::BIGINT AS points
FROM (SELECT cell, min(origin) AS corner FROM reached GROUP BY cell)
JOIN cover ON cell = [cover.cx, cover.cy]
GROUP BY corner, classification
