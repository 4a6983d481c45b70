WITH pauses AS (
    SELECT sensor_id,
           epoch_us(instant) - lag(epoch_us(instant)) OVER (PARTITION BY sensor_id ORDER BY instant)
           AS micros
    FROM (SELECT DISTINCT sensor_id, instant FROM timed_readings)
), observed AS (
    SELECT sensor_id, count(*) AS steps,
           quantile_disc((micros + 500000) // 1000000, 0.5) AS median_step_s
    FROM pauses WHERE micros IS NOT NULL GROUP BY sensor_id
)
SELECT sensor_id, steps, median_step_s, interval_s,
       CASE WHEN interval_s IS NULL THEN 'unplanned'
            WHEN median_step_s > 1.1 * interval_s THEN 'slower'
            WHEN median_step_s < 0.9 * interval_s THEN 'faster' ELSE 'as_planned' END AS verdict
FROM observed LEFT JOIN (SELECT * FROM installations WHERE interval_s > 0) USING (sensor_id)
