WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
),
as_of AS (SELECT max(fecha_carg) AS t FROM live_readings)
SELECT CAST(fecha_carg AS DATE) AS day, nombre AS station_name,
       CAST(round(CAST(CASE WHEN isnan(avg(no2)) OR isinf(avg(no2)) THEN NULL ELSE avg(no2) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_no2, CAST(round(CAST(CASE WHEN isnan(avg(pm10)) OR isinf(avg(pm10)) THEN NULL ELSE avg(pm10) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_pm10, CAST(round(CAST(CASE WHEN isnan(avg(pm25)) OR isinf(avg(pm25)) THEN NULL ELSE avg(pm25) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_pm25,
       CAST(round(CAST(CASE WHEN isnan(max(pm10)) OR isinf(max(pm10)) THEN NULL ELSE max(pm10) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS peak_pm10, count(*) AS n
FROM live, as_of WHERE fecha_carg >= CAST(CAST(as_of.t AS DATE) - INTERVAL 7 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY day, station_name
