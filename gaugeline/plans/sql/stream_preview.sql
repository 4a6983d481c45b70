SELECT batch_id, pos, phenomenon_time, value AS result, quality AS result_quality, sensor_id,
       sensor_name, observed_property, unit, thing_name
FROM incoming_readings
