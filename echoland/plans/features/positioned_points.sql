SELECT
    * EXCLUDE (xyz) REPLACE (
        classification::INT AS classification,
        intensity::INT AS intensity,
        red::INT AS red,
        green::INT AS green,
        blue::INT AS blue,
        infrared::INT AS infrared,
        returnnumber::INT AS returnnumber,
        numberofreturns::INT AS numberofreturns
    ),
    CASE WHEN isfinite(xyz[1]) THEN xyz[1] END AS x,
    CASE WHEN isfinite(xyz[2]) THEN xyz[2] END AS y,
    CASE WHEN isfinite(xyz[3]) THEN xyz[3] END AS z
FROM lidar_points
