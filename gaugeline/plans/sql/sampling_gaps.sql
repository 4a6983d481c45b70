SELECT sensor_id, gap_start, instant AS gap_end,
       (epoch_us(instant) - epoch_us(gap_start)) / 1e6 AS gap_s,
       floor(gap_s / interval_s + 0.5)::BIGINT - 1 AS missed
FROM (
    SELECT *, lag(instant) OVER (PARTITION BY sensor_id ORDER BY instant) AS gap_start
    FROM (SELECT DISTINCT sensor_id, instant FROM timed_readings)
) JOIN installations USING (sensor_id)
WHERE interval_s > 0 AND gap_s > 2.5 * interval_s
