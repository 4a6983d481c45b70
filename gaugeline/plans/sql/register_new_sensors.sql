-- The stand-in server fails the entities whose digest starts with 0.
SELECT sensor_id,
       CASE WHEN ids IS NULL THEN 'kept' WHEN ids[4] IS NULL THEN 'failed' ELSE 'registered' END
           AS action,
       coalesce(ids[4], datastream_id) AS datastream_id,
       ids[1] AS thing_id, ids[2] AS sensor_ref, ids[3] AS property_ref
FROM registry FULL JOIN (
    SELECT sensor_id, [if(md5(entity) >= '1', md5(entity), NULL) FOR entity IN [
                       'Thing:' || thing_name, 'Sensor:' || sensor_id,
                       'ObservedProperty:' || observed_property, 'Datastream:' || sensor_id]] AS ids
    FROM first_readings ANTI JOIN mapped_sensors USING (sensor_id)
) USING (sensor_id)
