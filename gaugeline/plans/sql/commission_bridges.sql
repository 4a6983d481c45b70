-- The stand-in server fails the Datastreams whose digest starts with 0.
WITH bridges AS (
    SELECT bridge_id, config_id, nullif(rtrim(base_url, '/'), '') AS server
    FROM (SELECT DISTINCT bridge_id FROM readings) LEFT JOIN connector_settings USING (bridge_id)
    QUALIFY row_number() OVER (PARTITION BY bridge_id ORDER BY deployed_at DESC, config_id DESC) = 1
), sensors AS (
    SELECT bridge_id, sensor_id, datastream_id AS configured_id,
           reports AND coalesce(datastream_id, '') = '' AS is_new,
           md5('Datastream:' || sensor_id) AS digest
    FROM (SELECT DISTINCT bridge_id, sensor_id, true AS reports FROM readings)
    FULL JOIN (SELECT * FROM bridges JOIN configured_ids USING (config_id))
        USING (bridge_id, sensor_id)
), answered AS (
    SELECT *, if(is_new AND server IS NOT NULL AND digest >= '1', digest, NULL) AS gained_id,
           coalesce(gained_id, configured_id) AS datastream_id
    FROM bridges JOIN sensors USING (bridge_id)
)
SELECT bridge_id, config_id, server, if(server IS NULL, 'preview', 'live') AS mode,
       count(*) FILTER (is_new) AS new_sensors, count(gained_id) AS registered,
       coalesce(list(struct_pack(sensor_id, datastream_id) ORDER BY sensor_id)
                FILTER (datastream_id IS NOT NULL), []) AS entries
FROM answered
GROUP BY bridge_id, config_id, server
