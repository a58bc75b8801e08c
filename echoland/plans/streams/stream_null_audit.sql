SELECT
    file_path,
    count(DISTINCT row_id) AS total_rows,
    count(DISTINCT row_id) FILTER (amount IS NULL) AS rows_with_null,
    count(*) FILTER (amount IS NULL) AS null_values
FROM ${converted_values}
GROUP BY file_path
