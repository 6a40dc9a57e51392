WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
)
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*) AS rows, count(DISTINCT nombre) AS stations,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM live GROUP BY ALL
