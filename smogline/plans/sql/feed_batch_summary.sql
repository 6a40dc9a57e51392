WITH bodies AS (
    SELECT response_id, fetched_at, body,
           coalesce(json_valid(body) AND json_type(body, '$.results') = 'ARRAY', false) AS ok
    FROM feed_responses
),
records AS (
    SELECT response_id, fetched_at, CAST(pos - 1 AS INTEGER) AS position, arr[pos] AS record
    FROM (SELECT response_id, fetched_at, CAST(json_extract(body, '$.results') AS JSON[]) AS arr FROM bodies WHERE ok) b,
         range(1, len(arr) + 1) t(pos)
),
checked AS (
    SELECT *, coalesce(json_type(record) <> 'OBJECT' OR (len(list_filter(json_keys(record), lambda k: NOT list_contains(['objectid', 'fiwareid', 'nombre', 'direccion', 'tipozona', 'tipoemisio', 'calidad_am', 'fecha_carg', 'geo_shape', 'geo_point_2d', 'parametros', 'mediciones', 'so2', 'no2', 'o3', 'co', 'pm10', 'pm25'], k))) > 0) OR (coalesce(json_type(record, '$.objectid'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.fiwareid'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.nombre'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.direccion'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.tipozona'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.tipoemisio'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.calidad_am'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.fecha_carg'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.geo_shape'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.geo_point_2d'), 'NULL') = 'NULL') OR (coalesce(json_type(record, '$.objectid'), 'NULL') <> 'NULL' AND NOT (json_type(record, '$.objectid') IN ('BIGINT', 'UBIGINT') OR (json_type(record, '$.objectid') = 'VARCHAR' AND regexp_full_match(record ->> 'objectid', '\d{1,18}')))) OR (coalesce(json_type(record, '$.fiwareid'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR ((json_type(record, '$.fiwareid') = 'VARCHAR' AND length(record ->> 'fiwareid') > 255)) OR (coalesce(json_type(record, '$.nombre'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR ((json_type(record, '$.nombre') = 'VARCHAR' AND length(record ->> 'nombre') > 255)) OR (coalesce(json_type(record, '$.direccion'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(json_type(record, '$.tipozona'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR ((json_type(record, '$.tipozona') = 'VARCHAR' AND length(record ->> 'tipozona') > 100)) OR (coalesce(json_type(record, '$.tipoemisio'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR ((json_type(record, '$.tipoemisio') = 'VARCHAR' AND length(record ->> 'tipoemisio') > 100)) OR (coalesce(json_type(record, '$.calidad_am'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR ((json_type(record, '$.calidad_am') = 'VARCHAR' AND length(record ->> 'calidad_am') > 100)) OR (coalesce(json_type(record, '$.parametros'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(json_type(record, '$.mediciones'), 'NULL') NOT IN ('NULL', 'VARCHAR')) OR (coalesce(json_type(record, '$.fecha_carg'), 'NULL') <> 'NULL' AND (json_type(record, '$.fecha_carg') <> 'VARCHAR' OR (CASE WHEN regexp_matches(record ->> 'fecha_carg', '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$') THEN try_strptime(regexp_replace(replace(record ->> 'fecha_carg', 'T', ' '), 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') END) IS NULL)) OR (coalesce(json_type(record, '$.geo_shape'), 'NULL') NOT IN ('NULL', 'OBJECT')) OR (coalesce(json_type(record, '$.geo_point_2d'), 'NULL') NOT IN ('NULL', 'OBJECT')) OR (coalesce(json_type(record, '$.so2'), 'NULL') <> 'NULL' AND NOT (json_type(record, '$.so2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(record, '$.so2') = 'VARCHAR' AND TRY_CAST(trim(record ->> 'so2') AS DOUBLE) IS NOT NULL))) OR (coalesce(json_type(record, '$.no2'), 'NULL') <> 'NULL' AND NOT (json_type(record, '$.no2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(record, '$.no2') = 'VARCHAR' AND TRY_CAST(trim(record ->> 'no2') AS DOUBLE) IS NOT NULL))) OR (coalesce(json_type(record, '$.o3'), 'NULL') <> 'NULL' AND NOT (json_type(record, '$.o3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(record, '$.o3') = 'VARCHAR' AND TRY_CAST(trim(record ->> 'o3') AS DOUBLE) IS NOT NULL))) OR (coalesce(json_type(record, '$.co'), 'NULL') <> 'NULL' AND NOT (json_type(record, '$.co') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(record, '$.co') = 'VARCHAR' AND TRY_CAST(trim(record ->> 'co') AS DOUBLE) IS NOT NULL))) OR (coalesce(json_type(record, '$.pm10'), 'NULL') <> 'NULL' AND NOT (json_type(record, '$.pm10') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(record, '$.pm10') = 'VARCHAR' AND TRY_CAST(trim(record ->> 'pm10') AS DOUBLE) IS NOT NULL))) OR (coalesce(json_type(record, '$.pm25'), 'NULL') <> 'NULL' AND NOT (json_type(record, '$.pm25') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(record, '$.pm25') = 'VARCHAR' AND TRY_CAST(trim(record ->> 'pm25') AS DOUBLE) IS NOT NULL))), true) AS bad FROM records
),
accepted AS (
    SELECT * FROM checked WHERE response_id NOT IN (SELECT response_id FROM checked WHERE bad)
),
typed AS (
    SELECT coalesce(TRY_CAST(record ->> 'objectid' AS BIGINT), NULL) AS objectid,
           record ->> 'nombre' AS nombre, record ->> 'direccion' AS direccion, record ->> 'tipozona' AS tipozona,
           record ->> 'parametros' AS parametros, record ->> 'mediciones' AS mediciones,
           TRY_CAST(record ->> 'so2' AS DOUBLE) AS so2, TRY_CAST(record ->> 'no2' AS DOUBLE) AS no2, TRY_CAST(record ->> 'o3' AS DOUBLE) AS o3, TRY_CAST(record ->> 'co' AS DOUBLE) AS co, TRY_CAST(record ->> 'pm10' AS DOUBLE) AS pm10, TRY_CAST(record ->> 'pm25' AS DOUBLE) AS pm25,
           record ->> 'tipoemisio' AS tipoemisio, CASE WHEN regexp_matches(record ->> 'fecha_carg', '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$') THEN try_strptime(regexp_replace(replace(record ->> 'fecha_carg', 'T', ' '), 'Z$', '+00:00'), '%Y-%m-%d %H:%M:%S%z') END AS fecha_carg,
           record ->> 'calidad_am' AS calidad_am, record ->> 'fiwareid' AS fiwareid,
           CAST(json_extract(record, '$.geo_shape') AS VARCHAR) AS geo_shape,
           {'lon': TRY_CAST(json_extract_string(record, '$.geo_point_2d.lon') AS DOUBLE),
             'lat': TRY_CAST(json_extract_string(record, '$.geo_point_2d.lat') AS DOUBLE)} AS geo_point_2d,
           response_id, fetched_at AS ingested_at, position
    FROM accepted
),
inserted AS (
    SELECT * EXCLUDE (rn, position) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY response_id, position) AS rn FROM typed
    ) WHERE rn = 1
)
SELECT b.response_id, b.fetched_at,
       CAST(coalesce(c.n, 0) AS INTEGER) AS records, CAST(coalesce(c.invalid, 0) AS INTEGER) AS invalid,
       CASE WHEN NOT b.ok THEN 'unparseable' WHEN coalesce(c.n, 0) = 0 THEN 'empty'
            WHEN coalesce(c.invalid, 0) > 0 THEN 'rejected' ELSE 'accepted' END AS outcome,
       CAST(coalesce(i.n, 0) AS BIGINT) AS inserted
FROM bodies b
LEFT JOIN (SELECT response_id, count(*) AS n, count(*) FILTER (WHERE bad) AS invalid FROM checked GROUP BY 1) c USING (response_id)
LEFT JOIN (SELECT response_id, count(*) AS n FROM inserted GROUP BY 1) i USING (response_id)
