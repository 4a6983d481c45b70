SELECT batch_id, 'live' AS mode,
       coalesce(arg_min(thing_name, pos), 'Wastewater Treatment Demo') AS thing_name,
       coalesce(list({sensor_id: sensor_id, name: sensor_name,
                      description: observed_property || ' sensor for the connector',
                      encodingType: 'application/json',
                      metadata: 'https://example.org/sensors/' || sensor_id} ORDER BY pos)
                FILTER (pos IS NOT NULL), []) AS sensors,
       coalesce(list(struct_pack(key := observed_property, name, definition, description)
           ORDER BY pos)
                FILTER (is_first), []) AS observed_properties,
       coalesce(list({sensor_id: sensor_id, sensor_name: sensor_name,
                      observed_property_key: observed_property, name: sensor_name || ' Datastream',
                      description: 'Datastream for ' || sensor_name,
                      observationType: 'OM_Measurement', unit: unit} ORDER BY pos)
                FILTER (pos IS NOT NULL), []) AS datastreams,
       ['https://store.example/v1/' || path
        FOR path IN ['Things', 'Sensors', 'ObservedProperties', 'Datastreams', 'Observations']]
       AS endpoints
FROM valid_envelopes LEFT JOIN (
    SELECT *, pos = min(pos) OVER (PARTITION BY batch_id, observed_property) AS is_first
    FROM incoming_readings JOIN property_entities USING (observed_property)
) USING (batch_id)
GROUP BY batch_id
