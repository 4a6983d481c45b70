SELECT batch_id, pos, sensor_id, false AS ok,
       'No datastream mapping available for this sensor.' AS message
FROM readings ANTI JOIN mapped_sensors USING (sensor_id)
