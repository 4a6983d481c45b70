SELECT batch_id, pos, phenomenon_time, value AS result, quality AS result_quality,
       struct_pack(sensor_id, sensor_name, observed_property, unit, thing_name) AS parameters,
       instant::DATE AS utc_day
FROM timed_readings WHERE isfinite(value)
