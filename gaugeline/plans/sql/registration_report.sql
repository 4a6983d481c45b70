SELECT batch_id, 'live' AS mode,
       last(entity_id ORDER BY response_id) FILTER (kind = 'Thing') AS thing_id,
       count(*) FILTER (kind = 'Datastream' AND ok AND entity_id <> '') AS created,
       coalesce(list({sensor_id: local_key, datastream_id: entity_id, status_code: status_code,
           ok: ok,
                      body: left(response_text, 500)} ORDER BY pos, response_id)
                FILTER (kind = 'Datastream'), []) AS results
FROM entity_answers
GROUP BY batch_id
