WITH linked AS (
    SELECT batch_id, r.pos, sensor_id, sensor_name, unit,
           last(entity_id ORDER BY response_id) FILTER (kind = 'Thing') AS thing_id,
           last(entity_id ORDER BY response_id)
               FILTER (kind = 'Sensor' AND local_key = sensor_id) AS sensor_ref,
           last(entity_id ORDER BY response_id)
               FILTER (kind = 'ObservedProperty' AND local_key = observed_property) AS property_ref
    FROM readings r JOIN entity_answers USING (batch_id)
    GROUP BY ALL
)
SELECT batch_id, pos, sensor_id, sensor_name || ' Datastream' AS name, thing_id, sensor_ref,
       property_ref,
       to_json({name: name, description: 'Datastream for ' || sensor_name,
                observationType: 'OM_Measurement',
                unitOfMeasurement: {name: unit, symbol: unit, definition: unit},
                properties: {sensor_id: sensor_id, unit: unit, connector: 'field link'},
                Thing: {'@iot.id': thing_id}, Sensor: {'@iot.id': sensor_ref},
                ObservedProperty: {'@iot.id': property_ref}})::VARCHAR AS body
FROM linked
