SELECT
    point_id,
    CASE
        WHEN coalesce(numberofreturns, 0) = 0 THEN 0
        ELSE returnnumber::DOUBLE / numberofreturns
    END AS return_ratio,
    (numberofreturns = 1)::INT AS is_single_return,
    CASE
        WHEN coalesce(numberofreturns, 0) = 0 THEN 0
        ELSE (returnnumber = numberofreturns)::INT
    END AS is_last_return
FROM lidar_points
