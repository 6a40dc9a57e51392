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
readings AS (
    SELECT station_id, measured_at, r.pollutant AS pollutant, r.v AS v FROM (
        SELECT station_id, measured_at, unnest([{'pollutant': 'so2', 'v': so2}, {'pollutant': 'no2', 'v': no2}, {'pollutant': 'o3', 'v': o3}, {'pollutant': 'co', 'v': co}, {'pollutant': 'pm10', 'v': pm10}, {'pollutant': 'pm25', 'v': pm25}]) AS r FROM merged WHERE station_id IS NOT NULL
    )
),
hours AS (
    SELECT station_id, pollutant, date_trunc('hour', measured_at) AS h, CAST(round(CAST(CASE WHEN isnan(avg(v)) OR isinf(avg(v)) THEN NULL ELSE avg(v) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS m FROM readings GROUP BY ALL
),
days AS (
    SELECT station_id, pollutant, date_trunc('day', measured_at) AS h, CAST(round(CAST(CASE WHEN isnan(avg(v)) OR isinf(avg(v)) THEN NULL ELSE avg(v) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS m FROM readings GROUP BY ALL
),
years AS (
    SELECT station_id, pollutant, date_trunc('year', measured_at) AS h, CAST(round(CAST(CASE WHEN isnan(avg(v)) OR isinf(avg(v)) THEN NULL ELSE avg(v) END AS DECIMAL(38,10)), 2) AS DOUBLE) AS m FROM readings GROUP BY ALL
),
eight_sums AS (
    SELECT station_id, pollutant, h, avg(m) OVER (PARTITION BY station_id, pollutant ORDER BY h
                                                   RANGE BETWEEN INTERVAL 7 HOURS PRECEDING AND CURRENT ROW) AS m
    FROM hours WHERE m IS NOT NULL
),
eight_days AS (
    SELECT station_id, pollutant, date_trunc('day', h) AS h, max(CAST(round(CAST(CASE WHEN isnan(m) OR isinf(m) THEN NULL ELSE m END AS DECIMAL(38,10)), 2) AS DOUBLE)) AS m FROM eight_sums GROUP BY ALL
),
rules(rule, pollutant, span, level, allowed) AS (
    VALUES ('no2_year', 'no2', 'year', NULL, 40.0), ('pm10_year', 'pm10', 'year', NULL, 40.0), ('pm25_year', 'pm25', 'year', NULL, 25.0),
           ('no2_hour', 'no2', 'hour', 200.0, 18.0), ('so2_hour', 'so2', 'hour', 350.0, 24.0), ('pm10_day', 'pm10', 'day', 50.0, 35.0),
           ('so2_day', 'so2', 'day', 125.0, 3.0), ('o3_8h', 'o3', '8h', 120.0, 25.0), ('co_8h', 'co', '8h', 10.0, 0.0)
),
means AS (
    SELECT 'hour' AS span, * FROM hours UNION ALL SELECT 'day', * FROM days UNION ALL SELECT 'year', * FROM years
    UNION ALL SELECT '8h', * FROM eight_days
),
found AS (
    SELECT station_id, CAST(year(h) AS INTEGER) AS year, rule,
           CASE WHEN span = 'year' THEN max(m) ELSE CAST(count(*) FILTER (WHERE m > level) AS DOUBLE) END AS value,
           CAST(allowed AS DOUBLE) AS allowed
    FROM means JOIN rules USING (span, pollutant) WHERE m IS NOT NULL GROUP BY station_id, year(h), rule, span, allowed
)
SELECT *, value > allowed AS exceeded FROM found
