WITH datastreams AS (
    SELECT batch_id, pos, sensor_id, thing_name, md5('Datastream:' || sensor_id) >= '1' AS ok,
           if(ok, md5('Datastream:' || sensor_id), NULL) AS datastream_id,
           if(ok, 201, 500) AS status_code,
           CASE WHEN NOT ok THEN 'error' WHEN datastream_id < '4' THEN ''
                WHEN datastream_id < '6' THEN '{"id":"' || datastream_id || '"}'
                ELSE '{"@iot.id":"' || datastream_id || '"}' END AS body
    FROM incoming_readings
), reports AS (
    SELECT batch_id, count(*) FILTER (ok) AS created,
           md5('Thing:' || coalesce(arg_min(thing_name, pos), 'Wastewater Treatment Demo'))
               AS thing,
           list(struct_pack(sensor_id, datastream_id, status_code, ok, body) ORDER BY pos)
               FILTER (pos IS NOT NULL) AS results
    FROM valid_envelopes LEFT JOIN datastreams USING (batch_id)
    GROUP BY batch_id
)
SELECT batch_id, if(thing IS NULL, 'rejected', 'live') AS mode,
       if(thing >= '1', thing, NULL) AS thing_id,
       coalesce(created, 0) AS created, coalesce(results, []) AS results
FROM envelopes LEFT JOIN reports USING (batch_id)
