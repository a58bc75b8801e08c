SELECT
    file_path,
    coalesce(max(total_rows), 0) AS row_count,
    coalesce(sum(null_count), 0)::BIGINT AS null_values,
    coalesce(
        string_agg(column_name, ',' ORDER BY column_name) FILTER (null_count > 0), ''
    ) AS null_columns,
    CASE
        WHEN row_count = 0 THEN 'unread'
        WHEN null_values > 0 THEN 'nulls'
        ELSE 'clean'
    END AS status
FROM ${train_file_listing}
LEFT JOIN ${file_null_report} USING (file_path)
WHERE starts_with(file_path, 'text/')
GROUP BY file_path
