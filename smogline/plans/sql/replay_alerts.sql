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
months AS (SELECT DISTINCT date_trunc('month', ingested_at) AS m FROM live WHERE fecha_carg IS NOT NULL),
known AS (
    SELECT m, objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at, so2, no2, o3, co, pm10, pm25 FROM live JOIN months ON ingested_at < m WHERE fecha_carg IS NOT NULL
    UNION ALL
    SELECT m, objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at, so2, no2, o3, co, pm10, pm25 FROM sim s, months WHERE fecha_carg IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM live l WHERE l.objectid = s.objectid AND l.fecha_carg = s.fecha_carg AND l.ingested_at < m)
),
limits AS (
    SELECT m, station_id, station_name, hour(measured_at) AS hour_of_day, CAST(round(CAST(CASE WHEN isnan(quantile_cont(so2, 0.75)) OR isinf(quantile_cont(so2, 0.75)) THEN NULL ELSE quantile_cont(so2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_so2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(no2, 0.75)) OR isinf(quantile_cont(no2, 0.75)) THEN NULL ELSE quantile_cont(no2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_no2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(o3, 0.75)) OR isinf(quantile_cont(o3, 0.75)) THEN NULL ELSE quantile_cont(o3, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_o3, CAST(round(CAST(CASE WHEN isnan(quantile_cont(co, 0.75)) OR isinf(quantile_cont(co, 0.75)) THEN NULL ELSE quantile_cont(co, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_co, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm10, 0.75)) OR isinf(quantile_cont(pm10, 0.75)) THEN NULL ELSE quantile_cont(pm10, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm10, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm25, 0.75)) OR isinf(quantile_cont(pm25, 0.75)) THEN NULL ELSE quantile_cont(pm25, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm25 FROM known GROUP BY ALL
),
judged AS (
    SELECT r.objectid AS station_id, r.fecha_carg AS alert_at, l.station_name AS limit_name, CAST(m AS DATE) AS limits_from,
           unnest([{'pollutant': 'so2', 'value': r.so2, 'limit': l.p75_so2}, {'pollutant': 'no2', 'value': r.no2, 'limit': l.p75_no2}, {'pollutant': 'o3', 'value': r.o3, 'limit': l.p75_o3}, {'pollutant': 'co', 'value': r.co, 'limit': l.p75_co}, {'pollutant': 'pm10', 'value': r.pm10, 'limit': l.p75_pm10}, {'pollutant': 'pm25', 'value': r.pm25, 'limit': l.p75_pm25}]) AS i
    FROM live r JOIN limits l ON l.station_id = r.objectid AND l.hour_of_day = hour(r.fecha_carg) AND l.m = date_trunc('month', r.ingested_at)
),
items AS (
    SELECT station_id, alert_at, limits_from, i.pollutant AS pollutant, i.value AS value, i."limit" AS "limit",
           row_number() OVER (PARTITION BY station_id, alert_at, i.pollutant ORDER BY limit_name NULLS LAST) AS rn
    FROM judged WHERE i.value > i."limit"
)
SELECT station_id, alert_at, pollutant, value, "limit", limits_from,
       EXISTS (SELECT 1 FROM sent_alerts a WHERE a.station_id = i.station_id AND a.alert_at = i.alert_at AND a.pollutant = i.pollutant) AS sent
FROM items i WHERE rn = 1
