-- The first archived reading of each sensor.
SELECT * FROM timed_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY batch_id, pos) = 1
