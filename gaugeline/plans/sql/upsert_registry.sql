SELECT sensor_id, coalesce(learned_id, r.datastream_id) AS datastream_id,
       r.datastream_id AS previous_id,
       CASE WHEN r.sensor_id IS NULL THEN 'inserted'
            WHEN learned_id IS NOT NULL AND learned_id IS DISTINCT FROM r.datastream_id
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM registry r FULL JOIN (
    SELECT local_key AS sensor_id, arg_max(entity_id, response_id) AS learned_id
    FROM entity_answers WHERE kind = 'Datastream' AND entity_id <> ''
    GROUP BY ALL
) USING (sensor_id)
