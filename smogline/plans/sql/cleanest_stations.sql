WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
),
sim_parsed AS (
    SELECT line_no, objectid, nombre, direccion, tipozona, parametros, mediciones,
           so2, no2, o3, co, pm10, pm25, tipoemisio,
           CASE WHEN regexp_matches(fecha_carg, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$')
                THEN try_strptime(regexp_replace(replace(fecha_carg, 'T', ' '), 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z')
           END AS fecha_carg,
           calidad_am, fiwareid, geo_shape,
           CASE WHEN json_valid(geo_point_2d)
                THEN {'lon': TRY_CAST(geo_point_2d ->> 'lon' AS DOUBLE), 'lat': TRY_CAST(geo_point_2d ->> 'lat' AS DOUBLE)}
           END AS geo_point_2d
    FROM simulated_hourly
),
sim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY line_no) AS rn FROM sim_parsed
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
),
merged AS (
    SELECT objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at,
           CAST(so2 AS DOUBLE) AS so2, CAST(no2 AS DOUBLE) AS no2, CAST(o3 AS DOUBLE) AS o3, CAST(co AS DOUBLE) AS co, CAST(pm10 AS DOUBLE) AS pm10, CAST(pm25 AS DOUBLE) AS pm25,
           calidad_am AS reported_quality, direccion AS address, tipozona AS zone_type, tipoemisio AS emission_type,
           geo_point_2d.lat AS lat, geo_point_2d.lon AS lon, 'real' AS source, 'Valencia' AS city
    FROM live s WHERE fecha_carg IS NOT NULL
    UNION ALL
    SELECT objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at,
           CAST(so2 AS DOUBLE) AS so2, CAST(no2 AS DOUBLE) AS no2, CAST(o3 AS DOUBLE) AS o3, CAST(co AS DOUBLE) AS co, CAST(pm10 AS DOUBLE) AS pm10, CAST(pm25 AS DOUBLE) AS pm25,
           calidad_am AS reported_quality, direccion AS address, tipozona AS zone_type, tipoemisio AS emission_type,
           geo_point_2d.lat AS lat, geo_point_2d.lon AS lon, 'simulated' AS source, 'Valencia' AS city
    FROM sim s WHERE fecha_carg IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM live l WHERE l.objectid = s.objectid AND l.fecha_carg = s.fecha_carg)
),
hourly AS (
    SELECT date_trunc('hour', measured_at) AS hour, city, station_id, station_name,
           CAST(round(CAST(CASE WHEN isnan(avg(so2)) OR isinf(avg(so2)) THEN NULL ELSE avg(so2) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_so2, CAST(round(CAST(CASE WHEN isnan(avg(no2)) OR isinf(avg(no2)) THEN NULL ELSE avg(no2) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_no2, CAST(round(CAST(CASE WHEN isnan(avg(o3)) OR isinf(avg(o3)) THEN NULL ELSE avg(o3) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_o3, CAST(round(CAST(CASE WHEN isnan(avg(co)) OR isinf(avg(co)) THEN NULL ELSE avg(co) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_co, CAST(round(CAST(CASE WHEN isnan(avg(pm10)) OR isinf(avg(pm10)) THEN NULL ELSE avg(pm10) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_pm10, CAST(round(CAST(CASE WHEN isnan(avg(pm25)) OR isinf(avg(pm25)) THEN NULL ELSE avg(pm25) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_pm25, count(*) AS n
    FROM merged GROUP BY ALL
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour DESC, station_name NULLS LAST) AS rn FROM hourly
    ) WHERE rn = 1
),
scored AS (
    SELECT *, coalesce(avg_no2, 0) + coalesce(avg_pm25, 0) + coalesce(avg_pm10, 0) + coalesce(avg_o3, 0)
              + coalesce(avg_so2, 0) AS "index"
    FROM latest
    WHERE station_name IS NOT NULL AND (avg_no2 IS NULL OR avg_no2 <= 25) AND (avg_pm25 IS NULL OR avg_pm25 <= 15)
      AND (avg_pm10 IS NULL OR avg_pm10 <= 45) AND (avg_o3 IS NULL OR avg_o3 <= 100) AND (avg_so2 IS NULL OR avg_so2 <= 40)
)
SELECT CAST(row_number() OVER (ORDER BY "index", station_id) AS INTEGER) AS position, station_id, station_name, hour,
       "index", avg_no2, avg_pm25, avg_pm10, avg_o3, avg_so2
FROM scored ORDER BY "index", station_id LIMIT 3
