SELECT datastream_id, unit, date_trunc('hour', instant) AS hour_start, count(*) AS points,
       count(good) AS good_points, min(good) AS min_value, max(good) AS max_value,
       avg(good) AS mean_value,
       first(good ORDER BY instant, batch_id, pos) FILTER (good IS NOT NULL) AS first_value,
       last(good ORDER BY instant, batch_id, pos) FILTER (good IS NOT NULL) AS last_value
FROM (SELECT *, if(quality = 'good', value, NULL) AS good FROM sensor_points)
JOIN mapped_sensors USING (sensor_id)
GROUP BY ALL
