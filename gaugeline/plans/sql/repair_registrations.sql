-- The stand-in server fails the entities whose digest starts with 0.
WITH sensors AS (
    SELECT batch_id, sensor_id, observed_property,
           first(thing_name) OVER (PARTITION BY batch_id ORDER BY pos) AS batch_thing
    FROM timed_readings SEMI JOIN entity_responses USING (batch_id)
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY batch_id DESC, pos DESC) = 1
), needed AS (
    SELECT batch_id, sensor_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['Thing', 'Sensor', 'ObservedProperty', 'Datastream']) AS kind,
           unnest([batch_thing, sensor_id, observed_property, sensor_id]) AS own_key
    FROM sensors
), answered AS (
    SELECT n.*, nullif(entity_id, '') AS logged_id, md5(n.kind || ':' || own_key) AS digest,
           if(digest >= '1', digest, NULL) AS new_id
    FROM needed n LEFT JOIN entity_answers a ON a.batch_id = n.batch_id AND a.kind = n.kind
        AND (n.kind = 'Thing' OR local_key = own_key)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, place ORDER BY response_id DESC) = 1
), unfinished AS (
    SELECT sensor_id, batch_id, list(coalesce(logged_id, new_id) ORDER BY place) AS ids,
           any_value(logged_id) FILTER (place = 4) AS old_id,
           any_value(new_id) FILTER (place = 4) AS offered_id
    FROM answered GROUP BY sensor_id, batch_id HAVING count(logged_id) < 4
)
SELECT sensor_id, batch_id, ids[1] AS thing_id, ids[2] AS sensor_ref, ids[3] AS property_ref,
       old_id, if(list_count(ids[:3]) = 3, offered_id, NULL) AS datastream_id,
       CASE WHEN list_count(ids[:3]) < 3 THEN 'blocked' WHEN offered_id IS NULL THEN 'failed'
            ELSE 'repaired' END AS outcome
FROM unfinished
