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
refreshed(old, m) AS (
    SELECT true, max(ingested_at) - INTERVAL 720 HOURS FROM live_readings UNION ALL SELECT false, TIMESTAMPTZ '9999-01-01 00:00:00+00'
),
known AS (
    SELECT old, objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at, so2, no2, o3, co, pm10, pm25 FROM live JOIN refreshed ON ingested_at < m WHERE fecha_carg IS NOT NULL
    UNION ALL
    SELECT old, objectid AS station_id, nombre AS station_name, fecha_carg AS measured_at, so2, no2, o3, co, pm10, pm25 FROM sim s, refreshed WHERE fecha_carg IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM live l WHERE l.objectid = s.objectid AND l.fecha_carg = s.fecha_carg AND l.ingested_at < m)
),
limits AS (
    SELECT old, station_id, station_name, hour(measured_at) AS hour_of_day, CAST(round(CAST(CASE WHEN isnan(quantile_cont(so2, 0.75)) OR isinf(quantile_cont(so2, 0.75)) THEN NULL ELSE quantile_cont(so2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_so2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(no2, 0.75)) OR isinf(quantile_cont(no2, 0.75)) THEN NULL ELSE quantile_cont(no2, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_no2, CAST(round(CAST(CASE WHEN isnan(quantile_cont(o3, 0.75)) OR isinf(quantile_cont(o3, 0.75)) THEN NULL ELSE quantile_cont(o3, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_o3, CAST(round(CAST(CASE WHEN isnan(quantile_cont(co, 0.75)) OR isinf(quantile_cont(co, 0.75)) THEN NULL ELSE quantile_cont(co, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_co, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm10, 0.75)) OR isinf(quantile_cont(pm10, 0.75)) THEN NULL ELSE quantile_cont(pm10, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm10, CAST(round(CAST(CASE WHEN isnan(quantile_cont(pm25, 0.75)) OR isinf(quantile_cont(pm25, 0.75)) THEN NULL ELSE quantile_cont(pm25, 0.75) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS p75_pm25 FROM known GROUP BY ALL
),
each AS (
    SELECT old, station_id, station_name, CAST(hour_of_day AS INTEGER) AS hour_of_day,
           unnest([{'pollutant': 'so2', 'v': p75_so2}, {'pollutant': 'no2', 'v': p75_no2}, {'pollutant': 'o3', 'v': p75_o3}, {'pollutant': 'co', 'v': p75_co}, {'pollutant': 'pm10', 'v': p75_pm10}, {'pollutant': 'pm25', 'v': p75_pm25}]) AS i FROM limits
),
pairs AS (
    SELECT station_id, station_name, hour_of_day, i.pollutant AS pollutant,
           max(i.v) FILTER (WHERE old) AS old_limit, max(i.v) FILTER (WHERE NOT old) AS new_limit
    FROM each GROUP BY ALL
)
SELECT * FROM pairs WHERE old_limit IS DISTINCT FROM new_limit
