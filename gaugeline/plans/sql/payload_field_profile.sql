SELECT member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       member.key IN ('sensor_id', 'sensor_name', 'observed_property', 'unit', 'value', 'timestamp',
                      'quality', 'thing_name') AS known,
       count(*) AS occurrences, count(DISTINCT batch_id) AS requests,
       count(DISTINCT bridge_id) AS bridges, min(received_at) AS first_seen
FROM raw_elements, json_each(element) AS member
WHERE json_type(element) = 'OBJECT'
GROUP BY ALL
