WITH live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY objectid, fecha_carg ORDER BY id) AS rn FROM live_readings
    ) WHERE rn = 1 OR objectid IS NULL OR fecha_carg IS NULL
)
SELECT objectid, list_sort(list(DISTINCT nombre)) AS names, count(*) AS readings
FROM live WHERE nombre IS NOT NULL GROUP BY objectid HAVING count(DISTINCT nombre) >= 2
