-- The normalised readings and the observations of each valid request.
SELECT batch_id,
       coalesce(list(struct_pack(sensor_id, sensor_name, observed_property, unit, value,
                                 "timestamp" := phenomenon_time, quality, thing_name) ORDER BY pos)
                FILTER (pos IS NOT NULL), []) AS readings,
       coalesce(list({phenomenonTime: phenomenon_time, result: value, resultQuality: quality,
                      parameters: struct_pack(sensor_id, sensor_name, observed_property, unit,
                                              thing_name)} ORDER BY pos)
                FILTER (pos IS NOT NULL), []) AS payloads
FROM valid_envelopes LEFT JOIN incoming_readings USING (batch_id)
GROUP BY batch_id
