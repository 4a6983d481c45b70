SELECT config_id, sensor_id, bridge_id, datastream_id, is_current
FROM configured_ids JOIN (
    SELECT *, row_number() OVER (PARTITION BY bridge_id ORDER BY deployed_at DESC,
               config_id DESC) = 1
           AS is_current
    FROM connector_settings
) USING (config_id)
