WITH planned AS (
    SELECT *, unnest((SELECT list(DISTINCT received_at::DATE) FROM readings)) AS utc_day,
           ceil(86400 / interval_s)::BIGINT AS expected_slots
    FROM installations WHERE interval_s > 0
), finite AS (
    SELECT sensor_id, instant::DATE AS utc_day,
           epoch_us(instant) - epoch_us(instant::DATE) AS micros
    FROM timed_readings WHERE isfinite(value)
)
SELECT sensor_id, utc_day, station_id, expected_slots,
       count(DISTINCT micros // 1000000 // interval_s) AS filled_slots,
       filled_slots / expected_slots AS completeness
FROM planned LEFT JOIN finite USING (sensor_id, utc_day)
GROUP BY sensor_id, utc_day, station_id, expected_slots
