SELECT sensor_id, batch_id, pos, bridge_id, received_at, sensor_name, observed_property, unit,
       thing_name, count(*) OVER (PARTITION BY sensor_id) AS waiting
FROM incoming_readings ANTI JOIN mapped_sensors USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY batch_id, pos) = 1
