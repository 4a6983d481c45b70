SELECT batch_id, pos, sensor_id, datastream_id, phenomenon_time,
       row_number() OVER (PARTITION BY sensor_id ORDER BY batch_id, pos) AS send_no,
       answer AS status_code, coalesce(answer = 201, false) AS ok
FROM rehearsed_posts JOIN mapped_sensors USING (sensor_id)
ANTI JOIN observation_responses USING (batch_id, pos)
WHERE isfinite(value)
