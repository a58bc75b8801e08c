SELECT column_name AS feature
FROM (DESCRIBE SELECT * EXCLUDE (point_id, split, classification) FROM ${point_features})
