SELECT batch_id, pos, sensor_id, instant,
       max(instant) OVER (PARTITION BY sensor_id ORDER BY epoch_us(received_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_known,
       (epoch_us(newest_known) - epoch_us(instant)) / 1e6 AS behind_s
FROM timed_readings
QUALIFY behind_s > 3600
