-- The last finite reading of each sensor and instant.
SELECT * FROM timed_readings WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY sensor_id, instant ORDER BY batch_id DESC, pos DESC) = 1
