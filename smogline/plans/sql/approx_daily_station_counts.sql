WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
)
SELECT CAST(fecha_carg AS DATE) AS day, count(*) AS readings, count(DISTINCT objectid) AS stations
FROM live WHERE fecha_carg IS NOT NULL GROUP BY ALL
