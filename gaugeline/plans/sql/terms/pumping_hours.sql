-- The mean of each role in the hours in which a station's pump never stood.
SELECT station_id, date_trunc('hour', instant) AS hour_start,
       avg(base_value) FILTER (sensor_role = 'inlet') AS inlet,
       avg(base_value) FILTER (sensor_role = 'outlet') AS outlet,
       avg(base_value) FILTER (sensor_role = 'speed') AS speed,
       avg(base_value) FILTER (sensor_role = 'flow') AS flow
FROM station_points
GROUP BY ALL
HAVING min(base_value) FILTER (sensor_role = 'speed') > 0 AND inlet + outlet + flow IS NOT NULL
