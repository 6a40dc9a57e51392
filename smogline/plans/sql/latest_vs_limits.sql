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
limits AS (
    SELECT station_id, station_name, city, CAST(hour(measured_at) AS INTEGER) AS hour_of_day,
           CAST(round(CAST(CASE WHEN isnan(quantile_cont(so2, 0.75)) OR isinf(quantile_cont(so2, 0.75)) THEN NULL ELSE quantile_cont(so2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_so2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(no2, 0.75)) OR isinf(quantile_cont(no2, 0.75)) THEN NULL ELSE quantile_cont(no2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_no2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(o3, 0.75)) OR isinf(quantile_cont(o3, 0.75)) THEN NULL ELSE quantile_cont(o3, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_o3, CAST(round(CAST(CASE WHEN isnan(quantile_cont(co, 0.75)) OR isinf(quantile_cont(co, 0.75)) THEN NULL ELSE quantile_cont(co, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_co, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm10, 0.75)) OR isinf(quantile_cont(pm10, 0.75)) THEN NULL ELSE quantile_cont(pm10, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm10, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm25, 0.75)) OR isinf(quantile_cont(pm25, 0.75)) THEN NULL ELSE quantile_cont(pm25, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm25, count(*) AS n
    FROM merged GROUP BY ALL
),
per_station AS (
    SELECT station_id, avg(p75_so2) AS m_so2, avg(p75_no2) AS m_no2, avg(p75_o3) AS m_o3, avg(p75_co) AS m_co, avg(p75_pm10) AS m_pm10, avg(p75_pm25) AS m_pm25 FROM limits GROUP BY station_id
),
station_limits AS (
    SELECT s.objectid AS station_id,
           CASE WHEN p.station_id IS NULL THEN 40.0 ELSE CAST(round(CAST(CASE WHEN isnan(p.m_so2) OR isinf(p.m_so2) THEN NULL ELSE p.m_so2 END AS DECIMAL(38,10)), 2) AS DOUBLE) END AS limit_so2, CASE WHEN p.station_id IS NULL THEN 25.0 ELSE CAST(round(CAST(CASE WHEN isnan(p.m_no2) OR isinf(p.m_no2) THEN NULL ELSE p.m_no2 END AS DECIMAL(38,10)), 2) AS DOUBLE) END AS limit_no2, CASE WHEN p.station_id IS NULL THEN 100.0 ELSE CAST(round(CAST(CASE WHEN isnan(p.m_o3) OR isinf(p.m_o3) THEN NULL ELSE p.m_o3 END AS DECIMAL(38,10)), 2) AS DOUBLE) END AS limit_o3, CASE WHEN p.station_id IS NULL THEN 10.0 ELSE CAST(round(CAST(CASE WHEN isnan(p.m_co) OR isinf(p.m_co) THEN NULL ELSE p.m_co END AS DECIMAL(38,10)), 2) AS DOUBLE) END AS limit_co, CASE WHEN p.station_id IS NULL THEN 45.0 ELSE CAST(round(CAST(CASE WHEN isnan(p.m_pm10) OR isinf(p.m_pm10) THEN NULL ELSE p.m_pm10 END AS DECIMAL(38,10)), 2) AS DOUBLE) END AS limit_pm10, CASE WHEN p.station_id IS NULL THEN 15.0 ELSE CAST(round(CAST(CASE WHEN isnan(p.m_pm25) OR isinf(p.m_pm25) THEN NULL ELSE p.m_pm25 END AS DECIMAL(38,10)), 2) AS DOUBLE) END AS limit_pm25
    FROM stations s LEFT JOIN per_station p ON p.station_id = s.objectid
),
longform AS (
    SELECT station_id, hour, 'pm25' AS pollutant, 1 AS position, avg_pm25 AS value, 15.0 AS fixed_limit FROM latest WHERE avg_pm25 IS NOT NULL
    UNION ALL
    SELECT station_id, hour, 'pm10' AS pollutant, 2 AS position, avg_pm10 AS value, 45.0 AS fixed_limit FROM latest WHERE avg_pm10 IS NOT NULL
    UNION ALL
    SELECT station_id, hour, 'no2' AS pollutant, 3 AS position, avg_no2 AS value, 25.0 AS fixed_limit FROM latest WHERE avg_no2 IS NOT NULL
    UNION ALL
    SELECT station_id, hour, 'o3' AS pollutant, 4 AS position, avg_o3 AS value, 100.0 AS fixed_limit FROM latest WHERE avg_o3 IS NOT NULL
    UNION ALL
    SELECT station_id, hour, 'so2' AS pollutant, 5 AS position, avg_so2 AS value, 40.0 AS fixed_limit FROM latest WHERE avg_so2 IS NOT NULL
)
SELECT l.station_id, l.hour, l.pollutant, CAST(l.position AS INTEGER) AS position, l.value,
       CASE l.pollutant WHEN 'pm25' THEN s.limit_pm25 WHEN 'pm10' THEN s.limit_pm10 WHEN 'no2' THEN s.limit_no2
                        WHEN 'o3' THEN s.limit_o3 ELSE s.limit_so2 END AS shown_limit,
       l.fixed_limit,
       CASE WHEN l.value < l.fixed_limit - 1e-6 THEN 'below' WHEN abs(l.value - l.fixed_limit) <= 1e-6 THEN 'at_limit'
            ELSE 'exceeded' END AS level
FROM longform l LEFT JOIN station_limits s ON s.station_id = l.station_id
