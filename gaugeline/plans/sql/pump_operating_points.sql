SELECT f.sensor_id, f.instant, f.station_id, f.base_value AS flow,
       first(o.base_value ORDER BY o.instant DESC, o.sensor_id) FILTER (o.sensor_role = 'inlet')
           AS inlet,
       first(o.base_value ORDER BY o.instant DESC, o.sensor_id) FILTER (o.sensor_role = 'outlet')
           AS outlet,
       first(o.base_value ORDER BY o.instant DESC, o.sensor_id) FILTER (o.sensor_role = 'speed')
           AS speed,
       outlet - inlet AS lift
FROM station_points f
LEFT JOIN (SELECT * FROM station_points WHERE sensor_role <> 'flow') o
       ON o.station_id = f.station_id AND o.instant BETWEEN f.instant - INTERVAL 1 HOUR
           AND f.instant
WHERE f.sensor_role = 'flow'
GROUP BY f.sensor_id, f.instant, f.station_id, f.base_value
