WITH loose_ids AS (
    SELECT sensor_id, translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz') AS loose_id
    FROM (SELECT sensor_id FROM readings UNION SELECT sensor_id FROM registry)
), suggestions AS (
    SELECT loose_id, min(sensor_id) AS suggested_id
    FROM loose_ids JOIN mapped_sensors USING (sensor_id)
    GROUP BY ALL
)
SELECT sensor_id, if(sensor_id IN (SELECT sensor_id FROM registry), 'blank_id', 'not_registered')
           AS cause,
       count(*) AS readings, count(DISTINCT batch_id) AS batches,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, suggested_id
FROM readings ANTI JOIN mapped_sensors USING (sensor_id)
JOIN loose_ids USING (sensor_id) LEFT JOIN suggestions USING (loose_id)
GROUP BY sensor_id, suggested_id
