WITH steps AS (
    SELECT sensor_id, station_id, instant AS t0, base_value AS v0,
           lead(instant) OVER series AS t1, lead(base_value) OVER series AS v1
    FROM station_points WHERE sensor_role = 'flow'
    WINDOW series AS (PARTITION BY sensor_id ORDER BY instant)
), pieces AS (
    SELECT *, epoch_us(greatest(t0, utc_day::TIMESTAMP) - t0) AS a,
           epoch_us(least(t1, utc_day + INTERVAL 1 DAY) - t0) AS b
    FROM (SELECT *, unnest(list_distinct([t0::DATE, t1::DATE])) AS utc_day
          FROM steps WHERE t1 <= t0 + INTERVAL 2 HOUR)
)
SELECT sensor_id, utc_day, station_id, sum(b - a) / 1e6 AS covered_s,
       sum((v0 + (v1 - v0) * (a + b) / 2 / epoch_us(t1 - t0)) * (b - a) / 3.6e9) AS volume_m3
FROM pieces WHERE b > a
GROUP BY ALL
