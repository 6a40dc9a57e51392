WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
)
SELECT id, objectid, nombre, fecha_carg, no2, pm10, pm25,
       concat(CASE WHEN no2 IS NULL THEN 'NO2 ' ELSE '' END, CASE WHEN pm10 IS NULL THEN 'PM10 ' ELSE '' END,
              CASE WHEN pm25 IS NULL THEN 'PM2.5 ' ELSE '' END) AS missing
FROM live WHERE no2 IS NULL OR pm10 IS NULL OR pm25 IS NULL
ORDER BY fecha_carg DESC, id DESC LIMIT 20
