SELECT
    split,
    file_name,
    count(*) AS points,
    count(*) FILTER (has_train) AS shared_points,
    shared_points / points AS shared_share
FROM (
    SELECT
        *,
        bool_or(split = 'train') OVER (
            PARTITION BY trunc(x / 5)::BIGINT, trunc(y / 5)::BIGINT
        ) AS has_train
    FROM ${located_points}
)
WHERE split <> 'train'
GROUP BY split, file_name
