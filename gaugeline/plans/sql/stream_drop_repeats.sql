SELECT DISTINCT sensor_id, instant, unit, value, quality FROM timed_readings WHERE isfinite(value)
