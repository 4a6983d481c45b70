WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT sensor_id, datastream_id FROM registry
        UNION ALL SELECT sensor_id, datastream_id FROM configured_ids
        UNION ALL SELECT local_key, entity_id FROM entity_answers WHERE kind = 'Datastream' AND ok
    ) WHERE datastream_id <> ''
), reached AS (
    SELECT sensor_id, sensor_id AS other FROM links
    UNION
    SELECT r.sensor_id, b.sensor_id
    FROM reached r JOIN links a ON a.sensor_id = r.other JOIN links b USING (datastream_id)
)
SELECT r.sensor_id, min(other) AS lineage_id, count(DISTINCT other) AS sensors,
       count(DISTINCT datastream_id) AS datastreams
FROM reached r JOIN links l ON l.sensor_id = r.other
GROUP BY ALL
