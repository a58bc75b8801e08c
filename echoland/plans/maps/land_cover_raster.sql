SELECT
    cx,
    cy,
    sum(votes)::BIGINT AS points,
    first(code ORDER BY votes DESC, code) AS classification,
    max(votes) / sum(votes) AS purity,
    count(*)::INT AS classes
FROM (
    SELECT cx, cy, classification AS code, count(*) AS votes
    FROM ${gridded_points}
    WHERE classification IS NOT NULL
    GROUP BY ALL
)
GROUP BY cx, cy
