WITH assigned AS (
    SELECT * FROM mapped_sensors
    UNION ALL BY NAME
    SELECT local_key AS sensor_id, entity_id AS datastream_id, response_id, responded_at
    FROM entity_answers WHERE kind = 'Datastream' AND entity_id <> ''
), changes AS (
    SELECT * FROM assigned
    QUALIFY datastream_id IS DISTINCT FROM
            lag(datastream_id) OVER (PARTITION BY sensor_id ORDER BY response_id NULLS FIRST)
)
SELECT sensor_id, row_number() OVER history AS version_no, datastream_id,
       responded_at AS valid_from,
       lead(responded_at) OVER history AS valid_to,
       lead(sensor_id) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY sensor_id ORDER BY response_id NULLS FIRST)
