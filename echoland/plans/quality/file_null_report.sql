SELECT *, bool_or(null_count > 0) OVER (PARTITION BY file_path) AS file_has_nulls
FROM (
    SELECT
        file_path,
        column_name,
        count(*) AS total_rows,
        count(*) FILTER (amount IS NULL) AS null_count,
        count(*) FILTER (isnan(amount)) AS nan_count
    FROM ${converted_values}
    GROUP BY ALL
)
