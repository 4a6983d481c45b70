SELECT received_at::DATE AS utc_day, sensor_id, count(*) AS readings,
       sum(count(*)) OVER (PARTITION BY received_at::DATE)::BIGINT AS total_readings
FROM readings
GROUP BY received_at::DATE, sensor_id
QUALIFY 100 * count(*) >= total_readings
