WITH linked AS (
    SELECT d.response_id, batch_id, d.pos, sensor_id, d.entity_id AS datastream_id,
           last(p.entity_id ORDER BY p.response_id) FILTER (p.kind = 'Thing') AS thing_id,
           last(p.entity_id ORDER BY p.response_id)
               FILTER (p.kind = 'Sensor' AND p.local_key = sensor_id) AS sensor_ref,
           last(p.entity_id ORDER BY p.response_id)
               FILTER (p.kind = 'ObservedProperty' AND p.local_key = observed_property)
               AS property_ref
    FROM entity_answers d JOIN readings USING (batch_id, pos) JOIN entity_answers p USING (batch_id)
    WHERE d.kind = 'Datastream' AND d.ok AND d.entity_id <> ''
    GROUP BY ALL
)
SELECT response_id, batch_id, pos, sensor_id, datastream_id,
       if(thing_id <> '', [], ['Thing']) || if(sensor_ref <> '', [], ['Sensor'])
           || if(property_ref <> '', [], ['ObservedProperty']) AS missing_parents
FROM linked WHERE len(missing_parents) > 0
