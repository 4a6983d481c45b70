SELECT * EXCLUDE (instant, phenomenon_time) FROM timed_readings
