WITH pulses AS (
    SELECT
        pointsourceid, count(*) AS echoes,
        CASE
            WHEN NOT bool_and(coalesce(returnnumber BETWEEN 1 AND numberofreturns, false))
                OR count(DISTINCT numberofreturns) > 1 THEN 'contradictory'
            WHEN count(DISTINCT returnnumber) < count(*) THEN 'repeated'
            WHEN count(*) < any_value(numberofreturns) THEN 'incomplete'
            ELSE 'complete'
        END AS kind
    FROM lidar_points
    WHERE gpstime > 0 AND gpstime < 2000000000
    GROUP BY pointsourceid, scanchannel, gpstime
),
lines AS (SELECT pointsourceid, count(*) AS points FROM lidar_points GROUP BY ALL)
SELECT
    lines.pointsourceid::INT AS pointsourceid, points,
    (points - coalesce(sum(echoes), 0))::BIGINT AS untimed_points, count(kind) AS pulses,
    count(*) FILTER (kind = 'contradictory') AS contradictory,
    count(*) FILTER (kind = 'repeated') AS repeated,
    count(*) FILTER (kind = 'incomplete') AS incomplete,
    count(*) FILTER (kind = 'complete') AS complete
FROM lines
LEFT JOIN pulses ON lines.pointsourceid IS NOT DISTINCT FROM pulses.pointsourceid
GROUP BY lines.pointsourceid, points
