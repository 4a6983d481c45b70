SELECT bridge_id, received_at::DATE AS utc_day, count(*) AS readings,
       count(*) FILTER (utc_offset IS NULL) AS no_offset, count(*) FILTER (delay < -60) AS future,
       count(*) FILTER (delay > 3600) AS late, min(delay) AS min_delay_s,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s, max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(instant)) / 1e6 AS delay FROM timed_readings)
GROUP BY ALL
