WITH RECURSIVE breaches AS (
    SELECT batch_id, pos, sensor_id, received_at, value, unit,
           if(value < min_value, 'low', 'high') AS side,
           if(value < min_value, min_value, max_value) AS limit_value,
           row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, batch_id, pos) AS number
    FROM readings JOIN unit_rules USING (observed_property, unit)
    WHERE isfinite(value) AND (value < min_value OR value > max_value)
), alerts AS (
    SELECT sensor_id, number, received_at AS raised_at FROM breaches WHERE number = 1
    UNION ALL
    SELECT sensor_id, min(b.number), min(received_at)
    FROM alerts JOIN breaches b USING (sensor_id)
    WHERE received_at >= raised_at + INTERVAL 6 HOUR
    GROUP BY sensor_id
)
SELECT * EXCLUDE (number) FROM breaches SEMI JOIN alerts USING (sensor_id, number)
