-- The stand-in server is unavailable for half of the observations, a different half at each retry.
WITH failed AS (
    SELECT batch_id, pos, sensor_id, base || '/Observations' AS endpoint, datastream_id,
           [n FOR n IN [1, 2, 3, 4, 5] IF md5(sensor_id || phenomenon_time || n) >= '8'][1]
               AS success
    FROM incoming_readings JOIN configured_requests USING (batch_id)
    JOIN configured_ids USING (config_id, sensor_id)
    WHERE base IS NOT NULL AND datastream_id <> '' AND md5(sensor_id || phenomenon_time) < '8'
)
SELECT batch_id, pos, sensor_id, endpoint, datastream_id, coalesce(success, 5) AS rounds,
       if(success IS NULL, 503, 201) AS status_code,
       if(success IS NULL, 'exhausted', 'delivered') AS outcome
FROM failed
