SELECT batch_id, pos, r.sensor_id, datastream_id,
       CASE WHEN response_id IS NOT NULL THEN 'sent' WHEN datastream_id IS NULL THEN 'unmapped'
            ELSE 'unsent' END AS outcome,
       status_code, coalesce(ok, false) AS ok, left(response_text, 500) AS body,
       if(outcome = 'unmapped', 'No datastream mapping available for this sensor.', transport_error)
           AS message
FROM readings r LEFT JOIN mapped_sensors USING (sensor_id) LEFT JOIN (
    SELECT * FROM logged_attempts
    QUALIFY response_id = max(response_id) OVER (PARTITION BY batch_id, pos)
) USING (batch_id, pos)
