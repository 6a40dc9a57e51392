SELECT max(fecha_carg) AS last_at,
       strftime((max(fecha_carg) AT TIME ZONE 'UTC') + INTERVAL 2 HOUR, '%d/%m/%Y %H:%M') AS shown
FROM live_readings
