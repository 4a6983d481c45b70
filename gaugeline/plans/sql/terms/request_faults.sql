-- Every fault of every request.
SELECT batch_id, -1 AS pos, if(json_type(document) = 'OBJECT', 'readings', 'body') AS field,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(document, '$.readings') IS NULL THEN 'missing'
            WHEN json_type(document, '$.readings') = 'NULL' THEN 'null'
            ELSE 'wrong_type' END AS reason
FROM parsed_envelopes WHERE NOT well_formed
UNION ALL
SELECT batch_id, pos, 'reading', 'not_object' FROM raw_elements WHERE json_type(element) <> 'OBJECT'
UNION ALL
SELECT batch_id, pos, field,
       CASE WHEN kind IS NULL THEN if(field IN ('quality', 'thing_name'), NULL, 'missing')
            WHEN kind = 'NULL' THEN 'null'
            WHEN kind IN ('ARRAY', 'OBJECT') THEN 'wrong_type'
            WHEN field = 'value' THEN if(isfinite(value), NULL, 'bad_value')
            WHEN kind = 'BOOLEAN' THEN 'wrong_type'
            WHEN field = 'timestamp' THEN if(event_time IS NULL, 'bad_value', NULL)
            WHEN kind <> 'VARCHAR' THEN 'wrong_type' END AS reason
FROM (
    SELECT *, json_type(element, '$.' || field) AS kind
    FROM (
        SELECT *, unnest(['sensor_id', 'sensor_name', 'observed_property', 'unit', 'value',
                          'timestamp', 'quality', 'thing_name']) AS field
        FROM typed_elements WHERE json_type(element) = 'OBJECT'
    )
)
WHERE reason IS NOT NULL
