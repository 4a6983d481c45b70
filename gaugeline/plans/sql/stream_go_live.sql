SELECT batch_id, pos, sensor_id, held_for, released_at, config_id, datastream_id,
       if(released_at IS NULL, NULL, answer) AS status_code
FROM scheduled_readings
