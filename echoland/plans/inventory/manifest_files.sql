SELECT line_id, split, file_name, split || '/' || file_name AS file_path
FROM (
    SELECT *, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+')[-1] AS file_name
    FROM manifest_lines
)
WHERE regexp_matches(file_name, '[A-Z0-9_-]+.parquet')
