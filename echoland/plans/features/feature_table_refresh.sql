WITH first_stored AS (
    SELECT
        point_id,
        z - min(z) OVER (PARTITION BY split, trunc(x / 5)::BIGINT, trunc(y / 5)::BIGINT) AS height,
        count(*) OVER (PARTITION BY split, trunc(x / 2)::BIGINT, trunc(y / 2)::BIGINT) AS density
    FROM ${positioned_points}
    WHERE landed_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
)
SELECT
    point_id,
    height_above_ground,
    local_density,
    CASE
        WHEN density IS NULL THEN 'inserted'
        WHEN density <> local_density OR height IS DISTINCT FROM height_above_ground THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM ${point_features}
LEFT JOIN first_stored USING (point_id)
