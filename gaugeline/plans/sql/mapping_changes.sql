WITH versions AS (
    SELECT *, lag(config_id) OVER (PARTITION BY bridge_id ORDER BY deployed_at, config_id)
               AS previous
    FROM connector_settings
), old_ids AS (
    SELECT v.config_id, sensor_id, datastream_id AS old_id
    FROM versions v JOIN configured_ids c ON c.config_id = v.previous
)
SELECT config_id, sensor_id, bridge_id, deployed_at,
       CASE WHEN old_id IS NULL THEN 'added' WHEN datastream_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_id, datastream_id AS new_id
FROM old_ids FULL JOIN configured_ids USING (config_id, sensor_id) JOIN versions USING (config_id)
WHERE old_id IS DISTINCT FROM datastream_id
