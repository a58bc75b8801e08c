WITH finite AS (
    FROM ${converted_values} SEMI JOIN ${complete_text_rows} USING (row_id) WHERE isfinite(amount)
)
SELECT
    column_name,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value,
    min(amount) AS min_value,
    max(amount) AS max_value
FROM (DESCRIBE SELECT * EXCLUDE (row_id, file_path) FROM text_points)
LEFT JOIN finite USING (column_name)
GROUP BY column_name
