WITH nulls AS (
    SELECT point_id, split, feature AS column_name, amount IS NULL AS is_null FROM ${feature_values}
    UNION ALL
    SELECT point_id, split, 'classification', classification IS NULL FROM lidar_points
)
SELECT
    split,
    column_name,
    count(*) FILTER (is_null) AS null_count,
    count(*) FILTER (has_null) AS rows_with_null,
    count(*) AS total_rows
FROM (SELECT *, bool_or(is_null) OVER (PARTITION BY point_id) AS has_null FROM nulls)
GROUP BY ALL
