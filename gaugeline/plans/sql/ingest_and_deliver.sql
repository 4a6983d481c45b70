WITH modes AS (
    SELECT batch_id, CASE WHEN batch_id NOT IN (SELECT batch_id FROM valid_envelopes)
               THEN 'rejected'
                          WHEN EXISTS (FROM registry) THEN 'live' ELSE 'preview' END AS mode
    FROM envelopes
), outcomes AS (
    SELECT batch_id, pos, sensor_id, datastream_id,
           if(datastream_id IS NULL, NULL, answer) AS status_code,
           coalesce(status_code = 201, false) AS ok,
           CASE status_code WHEN 500 THEN 'error' WHEN 201 THEN '' END AS body,
           if(datastream_id IS NULL, 'No datastream mapping available for this sensor.', NULL)
               AS message
    FROM incoming_readings LEFT JOIN mapped_sensors USING (sensor_id)
    WHERE EXISTS (FROM registry)
)
SELECT batch_id, mode, count(datastream_id) AS sent, count(*) FILTER (ok) AS succeeded,
       count(message) AS unmapped,
       coalesce(list(struct_pack(sensor_id, datastream_id, status_code, ok, body, message)
                     ORDER BY pos) FILTER (pos IS NOT NULL), []) AS results
FROM modes LEFT JOIN outcomes USING (batch_id)
GROUP BY batch_id, mode
