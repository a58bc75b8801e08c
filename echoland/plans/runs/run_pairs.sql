WITH logs AS (
    SELECT DISTINCT file_path AS log_path, left(file_path, -length('.log')) AS run_path
    FROM run_log_lines
    WHERE ends_with(file_path, '.log')
),
totals AS (
    SELECT file_path AS csv_path, left(file_path, -length('-stagemetrics.csv')) AS run_path
    FROM metric_files
    WHERE ends_with(file_path, '-stagemetrics.csv')
)
SELECT
    run_path,
    log_path,
    csv_path,
    CASE
        WHEN csv_path IS NULL THEN 'log_only' WHEN log_path IS NULL THEN 'csv_only' ELSE 'paired'
    END AS status
FROM logs
FULL JOIN totals USING (run_path)
