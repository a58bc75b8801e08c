WITH train AS (FROM ${complete_feature_values} WHERE split = 'train'),
measured AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        count(*) AS points,
        CASE
            WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount)
                THEN corr(a.amount, b.amount)
        END AS correlation
    FROM train AS a
    JOIN train AS b ON a.point_id = b.point_id AND a.feature < b.feature
    GROUP BY ALL
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM ${feature_names} AS a
    JOIN ${feature_names} AS b ON a.feature < b.feature
)
SELECT feature_a, feature_b, coalesce(points, 0) AS points, correlation
FROM pairs
LEFT JOIN measured USING (feature_a, feature_b)
