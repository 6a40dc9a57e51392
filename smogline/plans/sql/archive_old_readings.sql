WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
),
boundary AS (SELECT max(fecha_carg) - INTERVAL 2160 HOURS AS cut FROM live)
SELECT CAST(date_trunc('month', fecha_carg) AS DATE) AS month,
       count(*) FILTER (WHERE fecha_carg < cut) AS archived, count(*) FILTER (WHERE fecha_carg >= cut) AS kept
FROM live, boundary WHERE fecha_carg IS NOT NULL GROUP BY ALL
