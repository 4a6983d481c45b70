WITH learned AS (
    SELECT r.batch_id, r.pos, arg_max(entity_id, response_id) AS learned_id
    FROM incoming_readings r JOIN entity_answers ON local_key = sensor_id
        AND responded_at < received_at
    WHERE kind = 'Datastream' AND entity_id <> ''
    GROUP BY ALL
)
SELECT batch_id, pos, sensor_id, phenomenon_time,
       coalesce(learned_id, m.datastream_id) AS datastream_id,
       if(coalesce(learned_id, m.datastream_id) IS NULL, NULL, answer) AS status_code,
       coalesce(status_code = 201, false) AS ok
FROM incoming_readings LEFT JOIN learned USING (batch_id, pos)
LEFT JOIN mapped_sensors m USING (sensor_id)
