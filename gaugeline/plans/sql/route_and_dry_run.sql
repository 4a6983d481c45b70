WITH sized AS (
    SELECT batch_id, count(pos) AS n, count(DISTINCT observed_property) AS p,
           unnest(['push', 'register']) AS action
    FROM valid_envelopes LEFT JOIN incoming_readings USING (batch_id)
    GROUP BY batch_id
), judged AS (
    SELECT *, CASE WHEN base IS NULL THEN 'no_server'
                   WHEN action = 'push' AND NOT has_datastreams THEN 'no_datastreams' END AS reason
    FROM configured_requests JOIN sized USING (batch_id)
)
SELECT batch_id, action, config_id, connector, if(reason IS NULL, 'live', 'preview') AS mode,
       reason, base || if(action = 'push', '/Observations', '/Datastreams') AS endpoint,
       CASE reason WHEN 'no_server' THEN 'preview' WHEN 'no_datastreams' THEN 'live' END
           AS inner_mode,
       if(action = 'push', n, 1 + 2 * n + p) AS items
FROM judged
