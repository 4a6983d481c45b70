SELECT sensor_id, * EXCLUDE (sensor_id) FROM readings JOIN mapped_sensors USING (sensor_id)
