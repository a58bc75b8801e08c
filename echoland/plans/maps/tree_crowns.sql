WITH RECURSIVE tops AS (
    SELECT cx, cy, max(z) AS top_z, count(*) AS points
    FROM ${gridded_points}
    WHERE classification = 5
    GROUP BY ALL
),
leads AS (
    SELECT
        [own.cx, own.cy] AS cell, own.top_z, own.points,
        first([near.cx, near.cy] ORDER BY near.top_z DESC, near.cx, near.cy) AS uphill
    FROM (SELECT *, unnest(${square_shifts}, recursive := true) FROM tops) AS own
    JOIN tops AS near ON near.cx = own.cx + dx AND near.cy = own.cy + dy
    GROUP BY ALL
),
climbs AS (
    SELECT cell, points FROM leads
    UNION ALL
    SELECT uphill, climbs.points FROM climbs JOIN leads USING (cell) WHERE uphill <> cell
)
SELECT cell[1] AS cx, cell[2] AS cy, top_z, count(*) AS cells, sum(climbs.points)::BIGINT AS points
FROM climbs
JOIN leads USING (cell)
WHERE uphill = cell
GROUP BY cell, top_z
