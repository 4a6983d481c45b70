WITH newest AS (
    SELECT bridge_id, config_id, rtrim(base_url, '/') AS base FROM connector_settings
    QUALIFY row_number() OVER (PARTITION BY bridge_id ORDER BY deployed_at DESC, config_id DESC) = 1
), live AS (
    SELECT * FROM newest SEMI JOIN configured_ids USING (config_id) WHERE base <> ''
)
SELECT batch_id, pos, sensor_id, phenomenon_time,
       CASE WHEN NOT isfinite(value) THEN 'invalid' WHEN base IS NULL THEN 'preview'
            WHEN c.datastream_id <> '' THEN 'sent' ELSE 'unmapped' END AS outcome,
       if(outcome = 'sent', c.datastream_id, NULL) AS datastream_id,
       if(outcome = 'sent', answer, NULL) AS status_code, coalesce(status_code = 201, false) AS ok,
       if(outcome = 'sent', base || '/Observations', NULL) AS endpoint
FROM rehearsed_posts LEFT JOIN live USING (bridge_id)
LEFT JOIN configured_ids c USING (config_id, sensor_id)
