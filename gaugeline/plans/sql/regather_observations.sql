WITH learned AS (
    SELECT local_key AS sensor_id, entity_id, response_id, responded_at
    FROM entity_answers WHERE kind = 'Datastream' AND entity_id <> ''
), placements AS (
    SELECT batch_id, pos, r.sensor_id, answer,
           coalesce(arg_max(entity_id, learned.response_id) FILTER (responded_at < sent_at),
                    m.datastream_id) AS placed_in,
           coalesce(arg_max(entity_id, learned.response_id), m.datastream_id) AS current_id
    FROM rehearsed_posts r JOIN logged_attempts USING (batch_id, pos)
    LEFT JOIN learned ON learned.sensor_id = r.sensor_id
    LEFT JOIN mapped_sensors m ON m.sensor_id = r.sensor_id
    WHERE ok AND isfinite(value)
    GROUP BY batch_id, pos, r.sensor_id, answer, sent_at, m.datastream_id
)
SELECT batch_id, pos, sensor_id, list_sort(list(DISTINCT placed_in)) AS old_ids,
       current_id AS datastream_id, answer AS status_code, coalesce(answer = 201, false) AS ok
FROM placements WHERE placed_in IS NOT NULL
GROUP BY batch_id, pos, sensor_id, current_id, answer
HAVING NOT bool_or(placed_in = current_id)
