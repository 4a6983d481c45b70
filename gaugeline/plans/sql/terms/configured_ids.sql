-- The non-null members of each version's datastream map.
SELECT config_id, member.key AS sensor_id, member.value ->> '$' AS datastream_id
FROM (SELECT config_id, try_cast(datastream_map AS JSON) AS document FROM connector_settings),
     json_each(document) AS member
WHERE json_type(document) = 'OBJECT' AND member.type <> 'NULL'
