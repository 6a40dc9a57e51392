WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
)
SELECT id, objectid, nombre, fecha_carg, so2, no2, o3, co, pm10, pm25, calidad_am FROM (
    SELECT *, row_number() OVER (PARTITION BY nombre ORDER BY fecha_carg DESC, id) AS rn FROM live WHERE nombre IS NOT NULL
) WHERE rn = 1
