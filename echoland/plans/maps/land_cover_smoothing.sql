WITH RECURSIVE voted AS (
    SELECT 0 AS step, cx, cy, classification AS first_class, classification AS code
    FROM ${land_cover_raster}
    UNION ALL
    SELECT step + 1, cx, cy, first_class, first(code ORDER BY votes DESC, is_kept DESC, code)
    FROM (
        SELECT
            own.step, own.cx, own.cy, own.first_class, near.code,
            near.code = own.code AS is_kept, count(*) AS votes
        FROM (SELECT *, unnest(${square_shifts}, recursive := true) FROM voted) AS own
        JOIN voted AS near ON near.cx = own.cx + dx AND near.cy = own.cy + dy
        WHERE own.step < 3
        GROUP BY ALL
    )
    GROUP BY step, cx, cy, first_class
)
SELECT cx, cy, first_class, code AS final_class FROM voted WHERE step = 3
