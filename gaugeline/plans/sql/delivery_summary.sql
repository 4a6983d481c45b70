SELECT batch_id, count(*) AS readings, count(last_ok) AS sent,
       count(*) FILTER (last_ok) AS succeeded,
       count(*) FILTER (last_ok IS NULL AND datastream_id IS NULL) AS unmapped,
       count(*) FILTER (last_ok IS NULL AND datastream_id IS NOT NULL) AS unsent,
       coalesce(list(pos ORDER BY pos) FILTER (NOT last_ok), []) AS failed_positions
FROM readings LEFT JOIN mapped_sensors USING (sensor_id) LEFT JOIN (
    SELECT batch_id, pos, arg_max(ok, response_id) AS last_ok FROM logged_attempts GROUP BY ALL
) USING (batch_id, pos)
GROUP BY batch_id
