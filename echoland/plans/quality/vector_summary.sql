WITH complete AS (
    SELECT COLUMNS(*)::DOUBLE
    FROM (SELECT x, y, z, intensity, red, green, blue, infrared FROM ${located_points})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    column_name,
    count(amount) AS points,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS std_value,
    min(amount) AS min_value,
    max(amount) AS max_value
FROM unnest(['x', 'y', 'z', 'intensity', 'red', 'green', 'blue', 'infrared']) AS fields(column_name)
LEFT JOIN (FROM complete UNPIVOT (amount FOR column_name IN (COLUMNS(*)))) USING (column_name)
GROUP BY column_name
