SELECT batch_id, kind, local_key, ids[-1] AS entity_id, len(ids) AS responses,
       coalesce(ids[-1], '') = '' AND len([id FOR id IN ids IF id <> '']) > 0 AS overwritten
FROM (
    SELECT batch_id, kind, local_key, list(entity_id ORDER BY response_id) AS ids
    FROM entity_answers WHERE kind IN ('Thing', 'Sensor', 'ObservedProperty')
    GROUP BY ALL
)
