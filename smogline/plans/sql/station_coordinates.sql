WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
)
SELECT DISTINCT nombre, direccion, geo_point_2d.lon AS lon, geo_point_2d.lat AS lat
FROM live WHERE geo_point_2d IS NOT NULL
