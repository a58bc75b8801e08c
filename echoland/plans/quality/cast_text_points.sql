SELECT
    row_id,
    file_path,
    TRY_CAST(regexp_extract(
        COLUMNS(* EXCLUDE (row_id, file_path)),
        '(?i)\A *(nan|[+-]?(inf|infinity|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)) *\z',
        1
    ) AS DOUBLE)
FROM text_points
