SELECT objectid AS station_id, CAST(i AS INTEGER) AS vertex,
       geo_point_2d.lat + degrees((1000.0 / 6378137.0) * cos(2 * pi() * i / 60)) AS vertex_lat,
       geo_point_2d.lon + degrees(1000.0 * sin(2 * pi() * i / 60) / (6378137.0 * cos(radians(geo_point_2d.lat)))) AS vertex_lon
FROM stations, range(0, 61) t(i)
WHERE geo_point_2d.lat IS NOT NULL AND geo_point_2d.lon IS NOT NULL
