WITH levels AS (
    SELECT cx, cy, pointsourceid::INT AS flight_line, avg(z) AS level
    FROM ${gridded_points}
    WHERE classification = 2 AND pointsourceid IS NOT NULL
    GROUP BY ALL
),
offsets AS (
    SELECT
        flight_line,
        level - avg(level) OVER (
            PARTITION BY cx, cy
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS gap
    FROM levels
)
SELECT
    flight_line,
    count(*) AS soil_cells,
    count(gap) AS shared_cells,
    avg(gap) AS mean_offset,
    sqrt(avg(gap * gap)) AS rms_offset
FROM offsets
GROUP BY flight_line
