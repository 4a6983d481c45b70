-- The mapped readings with a finite value.
SELECT * FROM timed_readings JOIN mapped_sensors USING (sensor_id) WHERE isfinite(value)
