WITH entries AS (
    SELECT sensor_id, datastream_id, count(pos) AS seen,
           count(DISTINCT (observed_property, unit)) AS series,
           count(*) OVER (PARTITION BY datastream_id) - 1 AS sharers
    FROM registry LEFT JOIN readings USING (sensor_id)
    GROUP BY sensor_id, datastream_id
)
SELECT sensor_id, 'blank_id' AS finding, datastream_id, seen AS amount
FROM entries WHERE coalesce(datastream_id, '') = ''
UNION ALL
SELECT sensor_id, 'never_seen', datastream_id, 0 FROM entries WHERE seen = 0
UNION ALL
SELECT sensor_id, 'shared_id', datastream_id, sharers
FROM entries WHERE datastream_id <> '' AND sharers > 0
UNION ALL
SELECT sensor_id, 'mixed_series', datastream_id, series FROM entries WHERE series > 1
