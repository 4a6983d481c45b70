SELECT batch_id, pos, sensor_id, phenomenon_time,
       if(datastream_id <> '', 'sent', 'unmapped') AS outcome,
       nullif(datastream_id, '') AS datastream_id,
       if(outcome = 'sent', answer, NULL) AS status_code,
       coalesce(status_code = 201, false) AS ok
FROM incoming_readings JOIN configured_requests USING (batch_id)
LEFT JOIN configured_ids USING (config_id, sensor_id)
WHERE base IS NOT NULL AND has_datastreams
