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
),
as_of AS (SELECT max(fecha_carg) AS t FROM live_readings),
stats AS (
    SELECT station_id, station_name, city,
           CAST(round(CAST(CASE WHEN isnan(avg(so2)) OR isinf(avg(so2)) THEN NULL ELSE avg(so2) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_so2, CAST(round(CAST(CASE WHEN isnan(avg(no2)) OR isinf(avg(no2)) THEN NULL ELSE avg(no2) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_no2, CAST(round(CAST(CASE WHEN isnan(avg(o3)) OR isinf(avg(o3)) THEN NULL ELSE avg(o3) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_o3, CAST(round(CAST(CASE WHEN isnan(avg(co)) OR isinf(avg(co)) THEN NULL ELSE avg(co) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_co, CAST(round(CAST(CASE WHEN isnan(avg(pm10)) OR isinf(avg(pm10)) THEN NULL ELSE avg(pm10) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_pm10, CAST(round(CAST(CASE WHEN isnan(avg(pm25)) OR isinf(avg(pm25)) THEN NULL ELSE avg(pm25) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_pm25,
           CAST(round(CAST(CASE WHEN isnan(max(pm25)) OR isinf(max(pm25)) THEN NULL ELSE max(pm25) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_pm25, CAST(round(CAST(CASE WHEN isnan(max(pm10)) OR isinf(max(pm10)) THEN NULL ELSE max(pm10) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_pm10, CAST(round(CAST(CASE WHEN isnan(max(no2)) OR isinf(max(no2)) THEN NULL ELSE max(no2) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_no2, count(*) AS n
    FROM live_staged, as_of
    WHERE measured_at >= CAST(CAST(as_of.t AS DATE) - INTERVAL 30 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY avg_pm25 DESC NULLS FIRST) AS INTEGER) AS rank_pm25,
       CAST(rank() OVER (ORDER BY avg_pm10 DESC NULLS FIRST) AS INTEGER) AS rank_pm10,
       CAST(rank() OVER (ORDER BY avg_no2 DESC NULLS FIRST) AS INTEGER) AS rank_no2,
       CAST(rank() OVER (ORDER BY avg_so2 DESC NULLS FIRST) AS INTEGER) AS rank_so2,
       CAST(rank() OVER (ORDER BY avg_o3 DESC NULLS FIRST) AS INTEGER) AS rank_o3 FROM stats
),
overall AS (
    SELECT *, CAST(round(CAST((rank_pm25 + rank_pm10 + rank_no2) / 3.0 AS DECIMAL(38,10)), 1) AS DOUBLE) AS rank_overall FROM ranked
)
SELECT *, CASE WHEN rank_overall <= 3 THEN 'Zona Muy Contaminada' WHEN rank_overall <= 7 THEN 'Zona Contaminada'
                  WHEN rank_overall <= 12 THEN 'Zona Moderada' ELSE 'Zona Limpia' END AS zone_class
FROM overall
