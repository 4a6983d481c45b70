SELECT thing_name, observed_property, unit, window_start, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT *, date_trunc('hour', instant) - to_hours(unnest([0, 1, 2])) AS window_start
      FROM timed_readings WHERE isfinite(value))
GROUP BY ALL
