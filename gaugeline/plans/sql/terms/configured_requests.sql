-- Each valid request with the settings that its bridge had when it arrived.
SELECT batch_id, config_id, coalesce(connector_name, 'field link') AS connector,
       nullif(rtrim(base_url, '/'), '') AS base,
       config_id IN (SELECT config_id FROM configured_ids) AS has_datastreams
FROM valid_envelopes e
LEFT JOIN connector_settings s ON s.bridge_id = e.bridge_id AND deployed_at <= received_at
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY deployed_at DESC, config_id DESC) = 1
