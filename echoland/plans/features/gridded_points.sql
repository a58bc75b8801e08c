SELECT
    *,
    trunc(x / 2)::BIGINT AS cx,
    trunc(y / 2)::BIGINT AS cy,
    z - min(z) OVER (PARTITION BY trunc(x / 5)::BIGINT, trunc(y / 5)::BIGINT) AS height
FROM ${located_points}
