WITH RECURSIVE placed AS ${gridded_points},
built AS (
    SELECT cx, cy FROM placed GROUP BY ALL
    HAVING 2 * count(*) FILTER (classification = 6) > count(*)
),
links AS (
    SELECT [own.cx, own.cy] AS cell, [near.cx, near.cy] AS neighbour
    FROM (SELECT *, unnest(${square_shifts}, recursive := true) FROM built) AS own
    JOIN built AS near ON near.cx = own.cx + dx AND near.cy = own.cy + dy
),
reached AS (
    SELECT cell AS origin, cell FROM links GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (cell) WHERE neighbour > origin
)
SELECT
    corner[1] AS cx, corner[2] AS cy, count(DISTINCT cell) AS cells, count(*) AS points,
    min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, avg(height) AS mean_height
FROM (SELECT cell, min(origin) AS corner FROM reached GROUP BY cell)
JOIN placed ON cell = [placed.cx, placed.cy]
WHERE classification = 6
GROUP BY corner
