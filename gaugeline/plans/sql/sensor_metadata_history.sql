WITH marked AS (
    SELECT *, [sensor_name, observed_property, unit, thing_name] AS metadata,
           metadata IS DISTINCT FROM
           lag(metadata) OVER (PARTITION BY sensor_id ORDER BY instant, batch_id, pos) AS is_new
    FROM timed_readings
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sensor_id ORDER BY instant, batch_id, pos)
           AS version_no
    FROM marked
)
SELECT sensor_id, version_no, sensor_name, observed_property, unit, thing_name,
       min(instant) AS valid_from,
       lead(min(instant)) OVER (PARTITION BY sensor_id ORDER BY version_no) AS valid_to,
       count(*) AS readings
FROM numbered
GROUP BY sensor_id, version_no, sensor_name, observed_property, unit, thing_name
