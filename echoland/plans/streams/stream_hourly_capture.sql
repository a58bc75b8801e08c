WITH captures AS (
    SELECT *, (epoch(TIMESTAMP '2011-09-14 01:46:40') + floor(gpstime))::BIGINT AS captured
    FROM lidar_points
    WHERE gpstime > 0 AND gpstime < 2000000000
)
SELECT
    to_timestamp(captured // 3600 * 3600) AS hour_start,
    count(*) AS points,
    count(*) FILTER (epoch_us(landed_at) > (captured + 604800) * 1000000) AS late_points,
    avg(intensity) AS mean_intensity
FROM captures
GROUP BY hour_start
