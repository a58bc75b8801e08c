WITH counts AS (
    SELECT split, classification::INT AS classification, count(*) AS found
    FROM lidar_points
    WHERE classification IS NOT NULL
    GROUP BY ALL
),
pairings AS (
    SELECT split, unnest((SELECT list(DISTINCT classification) FROM counts)) AS classification
    FROM (SELECT DISTINCT split FROM counts)
),
shares AS (
    SELECT
        split,
        classification,
        coalesce(found, 0) AS points,
        points / sum(found) OVER (PARTITION BY split) AS share
    FROM pairings
    LEFT JOIN counts USING (split, classification)
)
SELECT own.*, own.share / nullif(train.share, 0) AS ratio_to_train
FROM shares AS own
LEFT JOIN shares AS train ON train.split = 'train' AND train.classification = own.classification
