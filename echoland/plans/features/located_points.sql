FROM ${positioned_points} WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
