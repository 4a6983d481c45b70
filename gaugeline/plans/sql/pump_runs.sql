WITH marked AS (
    SELECT *, lead(instant) OVER series AS next_instant,
           NOT coalesce(lag(base_value) OVER series > 0
                        AND lag(instant) OVER series >= instant - INTERVAL 2 HOUR, false) AS is_new
    FROM station_points WHERE sensor_role = 'speed'
    WINDOW series AS (PARTITION BY sensor_id ORDER BY instant)
), runs AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sensor_id ORDER BY instant) AS run,
           CASE WHEN next_instant IS NULL THEN 'open'
                WHEN next_instant > instant + INTERVAL 2 HOUR THEN 'gap' ELSE 'stop' END AS ending
    FROM marked WHERE base_value > 0
)
SELECT sensor_id, min(instant) AS started_at, max(instant) AS ended_at, station_id,
       count(*) AS points,
       avg(base_value) AS mean_speed, arg_max(ending, instant) AS ended_by
FROM runs
GROUP BY sensor_id, station_id, run
