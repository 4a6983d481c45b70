SELECT kind, local_key, entity_id, current_id, min(responded_at) AS created_at, copies
FROM (
    SELECT *, arg_max(entity_id, response_id) OVER entity AS current_id,
           count(DISTINCT entity_id) OVER entity AS copies
    FROM entity_answers WHERE ok AND entity_id <> ''
    WINDOW entity AS (PARTITION BY kind, local_key)
)
WHERE entity_id <> current_id
GROUP BY ALL
