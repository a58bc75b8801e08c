SELECT
    split,
    file_name,
    count(ndvi) AS measured_points,
    avg(ndvi) AS mean_ndvi,
    avg(ndwi) AS mean_ndwi,
    avg((ndvi > 0.2)::INT) AS vegetation_share,
    avg((ndwi > 0.2)::INT) AS water_share
FROM lidar_points
LEFT JOIN (FROM ${spectral_indices} WHERE ndvi + ndwi IS NOT NULL) USING (point_id)
GROUP BY ALL
