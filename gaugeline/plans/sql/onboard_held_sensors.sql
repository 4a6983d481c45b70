-- The stand-in server fails the Datastreams whose digest starts with 0.
WITH newest AS (
    SELECT bridge_id, deployed_at, base_url FROM connector_settings
    QUALIFY row_number() OVER (PARTITION BY bridge_id ORDER BY deployed_at DESC, config_id DESC) = 1
), waiting AS (
    SELECT batch_id, pos, bridge_id, greatest(received_at, deployed_at) AS known_at,
           md5('Datastream:' || sensor_id) AS gained_id
    FROM scheduled_readings JOIN newest USING (bridge_id)
    WHERE released_at IS NULL AND rtrim(base_url, '/') <> ''
), completed AS (
    SELECT bridge_id, max(known_at) + INTERVAL 1 MICROSECOND AS completed_at,
           (SELECT least(min(config_id), 0) FROM connector_settings)
               - row_number() OVER (ORDER BY bridge_id) AS completed_id
    FROM waiting GROUP BY bridge_id HAVING bool_or(gained_id >= '1')
), freed AS (
    SELECT * FROM waiting JOIN completed USING (bridge_id) WHERE gained_id >= '1'
)
SELECT batch_id, pos, sensor_id, held_for,
       coalesce(s.released_at, completed_at) AS released_at,
       coalesce(s.config_id, completed_id) AS config_id,
       coalesce(s.datastream_id, gained_id) AS datastream_id,
       if(coalesce(s.released_at, completed_at) IS NULL, NULL, answer) AS status_code
FROM scheduled_readings s LEFT JOIN freed USING (batch_id, pos)
