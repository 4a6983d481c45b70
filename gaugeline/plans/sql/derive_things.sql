SELECT thing_name, count(*) AS readings, min(batch_id) AS first_batch_id,
       coalesce((SELECT list(sensor_id ORDER BY sensor_id) FROM first_readings f
                 WHERE f.thing_name = r.thing_name), []) AS sensor_ids
FROM timed_readings r
GROUP BY thing_name
