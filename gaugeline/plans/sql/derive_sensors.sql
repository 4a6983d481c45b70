SELECT sensor_id, sensor_name AS name,
       observed_property || ' sensor for the connector' AS description,
       'application/json' AS encodingType, 'https://example.org/sensors/' || sensor_id AS metadata
FROM first_readings
