SELECT observed_property, base_unit,
       ['thing_day', 'thing', 'day', 'all'][grouping(thing_name, utc_day) + 1] AS grain,
       thing_name, utc_day, count(*) AS points, count(DISTINCT sensor_id) AS sensors,
       min(base_value) AS min_value, max(base_value) AS max_value, avg(base_value) AS mean_value
FROM (SELECT *, instant::DATE AS utc_day FROM clean_points)
GROUP BY observed_property, base_unit, CUBE (thing_name, utc_day)
