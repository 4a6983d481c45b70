WITH requests AS (
    SELECT *, coalesce(base IS NOT NULL AND has_datastreams, false) AS is_live
    FROM configured_requests
), outcomes AS (
    SELECT batch_id, pos, sensor_id, nullif(c.datastream_id, '') AS datastream_id,
           if(c.datastream_id <> '', answer, NULL) AS status_code,
           coalesce(status_code = 201, false) AS ok,
           if(c.datastream_id <> '', NULL, 'No datastream mapping available for this sensor.')
               AS message
    FROM incoming_readings JOIN requests USING (batch_id)
    LEFT JOIN configured_ids c USING (config_id, sensor_id)
    WHERE is_live
)
SELECT batch_id, config_id, if(is_live, 'live', 'preview') AS mode,
       base || '/Observations' AS endpoint, count(datastream_id) AS sent,
       coalesce(list(struct_pack(sensor_id, datastream_id, status_code, ok, message) ORDER BY pos)
                FILTER (pos IS NOT NULL), []) AS results
FROM requests LEFT JOIN outcomes USING (batch_id)
GROUP BY batch_id, config_id, is_live, base
