WITH heights AS (
    SELECT
        point_id, split, classification,
        z - min(z) OVER (PARTITION BY split, trunc(x / 5)::BIGINT, trunc(y / 5)::BIGINT) AS height
    FROM ${located_points}
),
predicted AS (
    SELECT
        split,
        classification,
        CASE
            WHEN ndwi > 0.2 THEN 9 WHEN height < 0.5 THEN 2 WHEN ndvi > 0.2 THEN 5 ELSE 6
        END AS prediction,
        avg((prediction = classification)::INT) OVER (PARTITION BY split) AS split_accuracy
    FROM heights
    JOIN ${spectral_indices} USING (point_id)
    WHERE classification IS NOT NULL AND ndvi IS NOT NULL AND ndwi IS NOT NULL
)
SELECT split, classification, prediction, count(*) AS points, split_accuracy
FROM predicted
GROUP BY ALL
