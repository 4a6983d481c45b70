WITH configured AS (
    SELECT bridge_id, sensor_id, datastream_id AS configured_id
    FROM configured_ids JOIN (
        SELECT bridge_id, arg_max(config_id, (deployed_at, config_id)) AS config_id
        FROM connector_settings GROUP BY bridge_id
    ) USING (config_id)
    WHERE datastream_id <> ''
), sent AS (
    SELECT bridge_id, sensor_id, count(*) AS seen FROM readings GROUP BY ALL
)
SELECT bridge_id, sensor_id,
       CASE WHEN configured_id IS NULL THEN 'missing' WHEN seen IS NULL THEN 'unused'
            WHEN configured_id <> datastream_id THEN 'conflicting' END AS finding,
       configured_id, datastream_id AS registry_id, coalesce(seen, 0) AS readings
FROM (SELECT * FROM configured FULL JOIN sent USING (bridge_id, sensor_id))
LEFT JOIN mapped_sensors USING (sensor_id)
WHERE finding IS NOT NULL
