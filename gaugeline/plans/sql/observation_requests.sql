SELECT batch_id, pos, sensor_id, datastream_id, phenomenon_time, value AS result,
       quality AS result_quality, 'https://store.example/v1/Observations' AS url,
       to_json({phenomenonTime: phenomenon_time, result: value, resultQuality: quality,
                Datastream: {'@iot.id': datastream_id},
                parameters: struct_pack(sensor_id, sensor_name, observed_property, unit)})::VARCHAR
       AS body
FROM deliverable_readings
