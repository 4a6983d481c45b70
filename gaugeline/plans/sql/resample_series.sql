WITH steps AS (
    SELECT *, lead(instant) OVER series AS next_instant, lead(base_value) OVER series AS next_value
    FROM clean_points
    WINDOW series AS (PARTITION BY sensor_id, base_unit ORDER BY instant)
), ticks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, instant), next_instant,
               INTERVAL 15 MINUTE))
           AS grid_time
    FROM steps WHERE next_instant <= instant + INTERVAL 2 HOUR
)
SELECT sensor_id, base_unit, instant AS grid_time, base_value AS value, false AS interpolated
FROM clean_points WHERE instant = time_bucket(INTERVAL 15 MINUTE, instant)
UNION ALL
SELECT sensor_id, base_unit, grid_time,
       base_value + (next_value - base_value)
           * (epoch_us(grid_time - instant) / epoch_us(next_instant - instant)),
       true
FROM ticks WHERE grid_time > instant
