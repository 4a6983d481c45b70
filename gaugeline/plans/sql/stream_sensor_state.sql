SELECT sensor_id, readings, last_received_at, instant, value, unit, quality,
       last_received_at < max(last_received_at) OVER () - INTERVAL 3 HOUR AS silent
FROM (SELECT sensor_id, count(*) AS readings, max(received_at) AS last_received_at
      FROM readings GROUP BY ALL)
LEFT JOIN (SELECT * FROM sensor_points QUALIFY instant = max(instant) OVER (PARTITION BY sensor_id))
USING (sensor_id)
