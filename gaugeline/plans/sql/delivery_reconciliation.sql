WITH tried AS (
    SELECT batch_id, pos, arg_max(sensor_id, response_id) AS last_sensor_id, count(*) AS tries,
           count(*) FILTER (ok) AS ok_tries, max(sent_at) AS last_sent_at
    FROM logged_attempts GROUP BY ALL
)
SELECT batch_id, pos, coalesce(sensor_id, last_sensor_id) AS sensor_id,
       CASE WHEN value IS NULL THEN 'orphan'
            WHEN tries IS NULL AND isfinite(value) AND datastream_id IS NOT NULL THEN 'never_sent'
            WHEN ok_tries = 0 THEN 'undelivered' WHEN ok_tries > 1 THEN 'duplicated' END AS finding,
       coalesce(tries, 0) AS attempts, coalesce(ok_tries, 0) AS ok_attempts, last_sent_at
FROM readings LEFT JOIN mapped_sensors USING (sensor_id) FULL JOIN tried USING (batch_id, pos)
WHERE finding IS NOT NULL
