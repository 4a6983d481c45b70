SELECT batch_id, pos, sensor_id, phenomenon_time,
       CASE WHEN NOT isfinite(value) THEN 'invalid' WHEN NOT has_registry THEN 'preview'
            WHEN m.datastream_id IS NULL THEN 'unmapped' ELSE 'sent' END AS outcome,
       if(outcome = 'sent', m.datastream_id, NULL) AS datastream_id,
       if(outcome = 'sent', answer, NULL) AS status_code, coalesce(status_code = 201, false) AS ok,
       CASE status_code WHEN 500 THEN 'error' WHEN 201 THEN '' END AS body
FROM (SELECT *, EXISTS (FROM registry) AS has_registry FROM rehearsed_posts)
LEFT JOIN mapped_sensors m USING (sensor_id)
