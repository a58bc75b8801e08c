WITH homed AS (
    SELECT
        split, file_name,
        CASE WHEN y + z IS NOT NULL THEN x END AS east, CASE WHEN x + z IS NOT NULL THEN y END AS north,
        trunc(east / 100)::BIGINT AS block_x, trunc(north / 100)::BIGINT AS block_y
    FROM ${positioned_points}
)
SELECT
    split, block_x, block_y, count(*) AS points,
    (
        SELECT count(*) FROM homed AS other
        WHERE other.split IS NOT DISTINCT FROM own.split
            AND (other.block_x <> own.block_x OR other.block_y <> own.block_y)
            AND own.block_x BETWEEN trunc((other.east - 5) / 100) AND trunc((other.east + 5) / 100)
            AND own.block_y BETWEEN trunc((other.north - 5) / 100) AND trunc((other.north + 5) / 100)
    ) AS margin_points,
    count(DISTINCT file_name) AS source_files,
    min(east) AS min_x, max(east) AS max_x, min(north) AS min_y, max(north) AS max_y
FROM homed AS own
GROUP BY split, block_x, block_y
