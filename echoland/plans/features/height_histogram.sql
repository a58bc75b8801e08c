SELECT
    *,
    sum(points) OVER (PARTITION BY classification ORDER BY layer)
    / sum(points) OVER (PARTITION BY classification) AS cumulative_share
FROM (
    SELECT classification, floor(height)::BIGINT AS layer, count(*) AS points
    FROM ${gridded_points}
    GROUP BY ALL
)
