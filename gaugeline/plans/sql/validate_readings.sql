SELECT batch_id, pos, bridge_id, received_at, count(field) = 0 AS valid,
       batch_id IN (SELECT batch_id FROM valid_envelopes) AS batch_valid,
       coalesce(list(struct_pack(field, reason) ORDER BY list_position(
                    ['sensor_id', 'sensor_name', 'observed_property', 'unit', 'value', 'timestamp',
                     'quality', 'thing_name'], field)) FILTER (field IS NOT NULL), []) AS faults
FROM raw_elements LEFT JOIN request_faults USING (batch_id, pos)
GROUP BY batch_id, pos, bridge_id, received_at
