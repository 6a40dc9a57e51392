WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
),
live_staged AS (
    SELECT objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at,
           CAST(so2 AS DOUBLE) AS so2, CAST(no2 AS DOUBLE) AS no2, CAST(o3 AS DOUBLE) AS o3, CAST(co AS DOUBLE) AS co, CAST(pm10 AS DOUBLE) AS pm10, CAST(pm25 AS DOUBLE) AS pm25,
           calidad_am AS reported_quality, direccion AS address, tipozona AS zone_type, tipoemisio AS emission_type,
           geo_point_2d.lat AS lat, geo_point_2d.lon AS lon, 'real' AS source, 'Valencia' AS city
    FROM live s WHERE fecha_carg IS NOT NULL
)
SELECT measured_at, date_trunc('hour', measured_at) AS hour, CAST(measured_at AS DATE) AS day,
       CAST(hour(measured_at) AS INTEGER) AS hour_of_day, CAST(dayofweek(measured_at) AS INTEGER) AS dow,
       station_id, station_name, city, so2, no2, o3, co, pm10, pm25, reported_quality,
       CASE WHEN pm25 IS NULL THEN 'Sin Datos' WHEN pm25 <= 5 THEN 'Excelente' WHEN pm25 <= 10 THEN 'Buena'
            WHEN pm25 <= 15 THEN 'Moderada' WHEN pm25 <= 25 THEN 'Pobre' WHEN pm25 <= 35 THEN 'Muy Pobre'
            ELSE 'Peligrosa' END AS pm25_class,
       CASE WHEN no2 IS NULL THEN 'Sin Datos' WHEN no2 <= 10 THEN 'Excelente' WHEN no2 <= 25 THEN 'Buena'
            WHEN no2 <= 40 THEN 'Moderada' WHEN no2 <= 50 THEN 'Pobre' ELSE 'Peligrosa' END AS no2_class
FROM live_staged
