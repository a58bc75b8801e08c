FROM (
    SELECT
        point_id, split, classification,
        COLUMNS(* EXCLUDE (point_id, split, classification))::DOUBLE
    FROM ${point_features}
)
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (point_id, split, classification))))
