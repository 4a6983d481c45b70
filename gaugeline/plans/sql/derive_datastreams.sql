SELECT sensor_id, batch_id, pos, sensor_name, observed_property AS property_key, thing_name,
       sensor_name || ' Datastream' AS name, 'Datastream for ' || sensor_name AS description,
       'OM_Measurement' AS observation_type,
       {name: unit, symbol: unit, definition: unit} AS unit_of_measurement
FROM first_readings
