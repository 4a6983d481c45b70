SELECT * EXCLUDE (instant, phenomenon_time, answer) FROM incoming_readings
