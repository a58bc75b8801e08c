WITH listed AS (SELECT file_path, count(*) AS lines FROM ${manifest_files} GROUP BY ALL),
filled AS (
    SELECT split || '/' || file_name AS file_path, count(*) AS found FROM lidar_points GROUP BY ALL
),
paths AS (
    SELECT file_path FROM listed
    UNION SELECT file_path FROM filled
    UNION SELECT file_path FROM stored_files
    WHERE regexp_full_match(file_path, '(?s)(train|val|test)/.*\.parquet')
)
SELECT
    file_path,
    coalesce(lines, 0) AS times_listed,
    size_bytes,
    coalesce(found, 0) AS points,
    times_listed = 1 AND size_bytes IS NOT NULL AND points > 0 AS consistent
FROM paths
LEFT JOIN listed USING (file_path)
LEFT JOIN stored_files USING (file_path)
LEFT JOIN filled USING (file_path)
