FROM ${cast_text_points}
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_path))))
