-- Each accepted reading with why it is held, and the settings that release it. That can happen at
-- its arrival or at any later deployment of its bridge.
WITH moments AS (
    SELECT batch_id, bridge_id, received_at AS moment FROM valid_envelopes
    UNION
    SELECT batch_id, bridge_id, deployed_at FROM valid_envelopes JOIN connector_settings
        USING (bridge_id)
    WHERE deployed_at > received_at
), in_force AS (
    SELECT batch_id, moment, config_id, rtrim(base_url, '/') AS server
    FROM moments JOIN connector_settings USING (bridge_id)
    WHERE deployed_at <= moment
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, moment ORDER BY deployed_at DESC, config_id DESC) = 1
), releases AS (
    SELECT batch_id, pos, moment AS released_at, config_id, server, datastream_id
    FROM incoming_readings JOIN in_force USING (batch_id)
    JOIN configured_ids USING (config_id, sensor_id)
    WHERE server <> '' AND datastream_id <> ''
    QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY moment) = 1
)
SELECT batch_id, pos, bridge_id, received_at, sensor_id, phenomenon_time, answer,
       CASE WHEN released_at = received_at THEN NULL WHEN base IS NULL THEN 'no_server'
            WHEN NOT has_datastreams THEN 'no_datastreams' ELSE 'unmapped' END AS held_for,
       released_at, releases.config_id, server, datastream_id
FROM incoming_readings JOIN configured_requests USING (batch_id)
LEFT JOIN releases USING (batch_id, pos)
