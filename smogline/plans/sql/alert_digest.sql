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
limits AS (
    SELECT station_id, station_name, city, CAST(hour(measured_at) AS INTEGER) AS hour_of_day,
           CAST(round(CAST(CASE WHEN isnan(quantile_cont(so2, 0.75)) OR isinf(quantile_cont(so2, 0.75)) THEN NULL ELSE quantile_cont(so2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_so2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(no2, 0.75)) OR isinf(quantile_cont(no2, 0.75)) THEN NULL ELSE quantile_cont(no2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_no2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(o3, 0.75)) OR isinf(quantile_cont(o3, 0.75)) THEN NULL ELSE quantile_cont(o3, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_o3, CAST(round(CAST(CASE WHEN isnan(quantile_cont(co, 0.75)) OR isinf(quantile_cont(co, 0.75)) THEN NULL ELSE quantile_cont(co, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_co, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm10, 0.75)) OR isinf(quantile_cont(pm10, 0.75)) THEN NULL ELSE quantile_cont(pm10, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm10, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm25, 0.75)) OR isinf(quantile_cont(pm25, 0.75)) THEN NULL ELSE quantile_cont(pm25, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm25, count(*) AS n
    FROM merged GROUP BY ALL
),
live_staged AS (
    SELECT objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at,
           CAST(so2 AS DOUBLE) AS so2, CAST(no2 AS DOUBLE) AS no2, CAST(o3 AS DOUBLE) AS o3, CAST(co AS DOUBLE) AS co, CAST(pm10 AS DOUBLE) AS pm10, CAST(pm25 AS DOUBLE) AS pm25,
           calidad_am AS reported_quality, direccion AS address, tipozona AS zone_type, tipoemisio AS emission_type,
           geo_point_2d.lat AS lat, geo_point_2d.lon AS lon, 'real' AS source, 'Valencia' AS city
    FROM live s WHERE fecha_carg IS NOT NULL
),
alerts AS (
    SELECT r.measured_at AS alert_at, r.station_id, r.station_name, l.station_name AS limit_name, r.city,
           l.hour_of_day,
           r.so2 AS value_so2, r.no2 AS value_no2, r.o3 AS value_o3, r.co AS value_co, r.pm10 AS value_pm10, r.pm25 AS value_pm25,
           l.p75_so2 AS limit_so2, l.p75_no2 AS limit_no2, l.p75_o3 AS limit_o3, l.p75_co AS limit_co, l.p75_pm10 AS limit_pm10, l.p75_pm25 AS limit_pm25,
           r.so2 > l.p75_so2 AS alert_so2, r.no2 > l.p75_no2 AS alert_no2, r.o3 > l.p75_o3 AS alert_o3, r.co > l.p75_co AS alert_co, r.pm10 > l.p75_pm10 AS alert_pm10, r.pm25 > l.p75_pm25 AS alert_pm25
    FROM live_staged r JOIN limits l ON l.station_id = r.station_id AND l.hour_of_day = hour(r.measured_at)
    WHERE coalesce(r.so2 > l.p75_so2, false) OR coalesce(r.no2 > l.p75_no2, false) OR coalesce(r.o3 > l.p75_o3, false) OR coalesce(r.co > l.p75_co, false) OR coalesce(r.pm10 > l.p75_pm10, false) OR coalesce(r.pm25 > l.p75_pm25, false)
)
SELECT CAST(timezone('Europe/Madrid', alert_at) AS TIMESTAMP) AS alert_local, alert_at, station_id, station_name,
       limit_name,
       CASE WHEN alert_so2 THEN 'SO2: ' || CAST(CAST(round(CAST(value_so2 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' (lim: ' || CAST(CAST(round(CAST(limit_so2 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ')' END AS text_so2, CASE WHEN alert_no2 THEN 'NO2: ' || CAST(CAST(round(CAST(value_no2 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' (lim: ' || CAST(CAST(round(CAST(limit_no2 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ')' END AS text_no2, CASE WHEN alert_o3 THEN 'O3: ' || CAST(CAST(round(CAST(value_o3 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' (lim: ' || CAST(CAST(round(CAST(limit_o3 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ')' END AS text_o3, CASE WHEN alert_co THEN 'CO: ' || CAST(CAST(round(CAST(value_co AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' (lim: ' || CAST(CAST(round(CAST(limit_co AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ')' END AS text_co, CASE WHEN alert_pm10 THEN 'PM10: ' || CAST(CAST(round(CAST(value_pm10 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' (lim: ' || CAST(CAST(round(CAST(limit_pm10 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ')' END AS text_pm10, CASE WHEN alert_pm25 THEN 'PM2.5: ' || CAST(CAST(round(CAST(value_pm25 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' (lim: ' || CAST(CAST(round(CAST(limit_pm25 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ')' END AS text_pm25
FROM alerts ORDER BY alert_at DESC, station_id, limit_name NULLS LAST LIMIT 50
