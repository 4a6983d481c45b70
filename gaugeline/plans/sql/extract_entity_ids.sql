SELECT response_id, kind, local_key, entity_id,
       CASE WHEN iot_id IS NOT NULL THEN 'iot_id' WHEN plain_id IS NOT NULL THEN 'id'
            WHEN location_id IS NOT NULL THEN 'location' ELSE 'none' END AS id_source,
       ok
FROM entity_answers
