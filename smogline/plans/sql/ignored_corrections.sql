WITH keyed AS (
    SELECT *, first_value(id) OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS kept_id
    FROM live_readings WHERE objectid IS NOT NULL AND fecha_carg IS NOT NULL
)
SELECT l.objectid, l.fecha_carg, l.kept_id, l.id AS ignored_id, 'so2' AS pollutant, k.so2 AS kept_value, l.so2 AS ignored_value
FROM keyed l JOIN live_readings k ON k.id = l.kept_id
WHERE l.id <> l.kept_id AND l.so2 IS DISTINCT FROM k.so2
UNION ALL
SELECT l.objectid, l.fecha_carg, l.kept_id, l.id AS ignored_id, 'no2' AS pollutant, k.no2 AS kept_value, l.no2 AS ignored_value
FROM keyed l JOIN live_readings k ON k.id = l.kept_id
WHERE l.id <> l.kept_id AND l.no2 IS DISTINCT FROM k.no2
UNION ALL
SELECT l.objectid, l.fecha_carg, l.kept_id, l.id AS ignored_id, 'o3' AS pollutant, k.o3 AS kept_value, l.o3 AS ignored_value
FROM keyed l JOIN live_readings k ON k.id = l.kept_id
WHERE l.id <> l.kept_id AND l.o3 IS DISTINCT FROM k.o3
UNION ALL
SELECT l.objectid, l.fecha_carg, l.kept_id, l.id AS ignored_id, 'co' AS pollutant, k.co AS kept_value, l.co AS ignored_value
FROM keyed l JOIN live_readings k ON k.id = l.kept_id
WHERE l.id <> l.kept_id AND l.co IS DISTINCT FROM k.co
UNION ALL
SELECT l.objectid, l.fecha_carg, l.kept_id, l.id AS ignored_id, 'pm10' AS pollutant, k.pm10 AS kept_value, l.pm10 AS ignored_value
FROM keyed l JOIN live_readings k ON k.id = l.kept_id
WHERE l.id <> l.kept_id AND l.pm10 IS DISTINCT FROM k.pm10
UNION ALL
SELECT l.objectid, l.fecha_carg, l.kept_id, l.id AS ignored_id, 'pm25' AS pollutant, k.pm25 AS kept_value, l.pm25 AS ignored_value
FROM keyed l JOIN live_readings k ON k.id = l.kept_id
WHERE l.id <> l.kept_id AND l.pm25 IS DISTINCT FROM k.pm25
