WITH classes AS (
    SELECT
        trunc(x / 2)::BIGINT AS cx, trunc(y / 2)::BIGINT AS cy,
        (TIMESTAMP '2011-09-14 01:46:40' + to_seconds(floor(gpstime)::BIGINT))::DATE AS capture_day,
        classification, count(*) AS points, max(z) AS surface
    FROM ${located_points}
    WHERE classification IS NOT NULL AND gpstime > 0 AND gpstime < 2000000000
    GROUP BY ALL
),
visits AS (
    SELECT
        cx, cy, capture_day, sum(points)::BIGINT AS points, max(surface) AS surface,
        first(classification ORDER BY points DESC, classification) AS classification
    FROM classes
    GROUP BY ALL
)
SELECT
    cx, cy, capture_day, lag(capture_day) OVER cell AS previous_day, points, classification,
    lag(classification) OVER cell AS previous_class,
    surface - lag(surface) OVER cell AS surface_change
FROM visits
WINDOW cell AS (PARTITION BY cx, cy ORDER BY capture_day)
QUALIFY previous_day IS NOT NULL
