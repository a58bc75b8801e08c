WITH both_layouts AS (
    SELECT 'typed' AS layout, split || '/' || file_name AS file_path, * FROM ${positioned_points}
    UNION ALL BY NAME
    SELECT 'text' AS layout, * FROM ${cast_text_points}
),
judged AS (
    SELECT
        layout,
        file_path,
        CASE
            WHEN (isfinite(x) AND isfinite(y) AND isfinite(z)) IS NOT TRUE THEN 'position'
            WHEN (
                isfinite(intensity) AND isfinite(red) AND isfinite(green) AND isfinite(blue)
                AND isfinite(infrared) AND isfinite(returnnumber) AND isfinite(numberofreturns)
            ) IS NOT TRUE THEN 'attribute'
            WHEN classification BETWEEN 0 AND 99 AND classification = floor(classification)
                THEN 'none'
            ELSE 'label'
        END AS flaw
    FROM both_layouts
)
SELECT
    layout,
    file_path,
    count(*) FILTER (flaw = 'none') AS accepted,
    count(*) FILTER (flaw = 'position') AS bad_position,
    count(*) FILTER (flaw = 'attribute') AS bad_attribute,
    count(*) FILTER (flaw = 'label') AS bad_label
FROM judged
GROUP BY ALL
