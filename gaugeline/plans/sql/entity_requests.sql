SELECT DISTINCT 'Thing' AS kind, thing_name AS local_key, 'https://store.example/v1/Things' AS url,
       thing_name AS name, 'Monitored asset' AS description, NULL AS link,
       to_json({name: name, description: description,
                properties: {project: 'water network', connector: 'field link'}})::VARCHAR AS body
FROM timed_readings
UNION ALL
SELECT 'Sensor', sensor_id, 'https://store.example/v1/Sensors', sensor_name,
       observed_property || ' sensor for the connector' AS description,
       'https://example.org/sensors/' || sensor_id AS link,
       to_json({name: sensor_name, description: description, encodingType: 'application/json',
                metadata: link})::VARCHAR
FROM first_readings
UNION ALL
SELECT 'ObservedProperty', observed_property, 'https://store.example/v1/ObservedProperties', name,
       description, definition, to_json(struct_pack(name, definition, description))::VARCHAR
FROM property_entities SEMI JOIN readings USING (observed_property)
