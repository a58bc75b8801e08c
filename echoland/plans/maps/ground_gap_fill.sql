WITH RECURSIVE spread AS (
    SELECT
        0 AS step, cx, cy,
        min(z) FILTER (classification = 2) AS ground_z,
        CASE WHEN ground_z IS NOT NULL THEN 0 END AS fill_round
    FROM ${gridded_points}
    GROUP BY cx, cy
    UNION ALL
    SELECT
        own.step + 1, own.cx, own.cy,
        coalesce(own.ground_z, avg(near.ground_z)),
        coalesce(own.fill_round, CASE WHEN count(near.ground_z) > 0 THEN own.step + 1 END)
    FROM (SELECT *, unnest(${square_shifts}, recursive := true) FROM spread) AS own
    JOIN spread AS near ON near.cx = own.cx + dx AND near.cy = own.cy + dy
    WHERE EXISTS (FROM spread WHERE fill_round = step)
    GROUP BY own.step, own.cx, own.cy, own.ground_z, own.fill_round
)
SELECT cx, cy, ground_z, fill_round FROM spread QUALIFY step = max(step) OVER ()
