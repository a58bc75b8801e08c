SELECT
    point_id,
    scaled.split,
    stored.classification::INT AS classification,
    list_value(*COLUMNS(scaled.* EXCLUDE (point_id, split))) AS features
FROM ${scaled_features} AS scaled
JOIN lidar_points AS stored USING (point_id)
