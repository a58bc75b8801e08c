SELECT
    point_id, split, file_name, x, y, z, intensity, classification,
    red, green, blue, infrared, returnnumber, numberofreturns
FROM ${positioned_points}
SEMI JOIN ${manifest_files} USING (split, file_name)
