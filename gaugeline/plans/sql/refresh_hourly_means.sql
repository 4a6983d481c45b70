WITH old_hours AS (
    SELECT sensor_id, date_trunc('hour', instant) AS hour_start, count(*) AS old_points,
           avg(base_value) AS old_mean
    FROM clean_points GROUP BY ALL
), new_hours AS (
    SELECT sensor_id, date_trunc('hour', instant) AS hour_start, count(base_value) AS new_points,
           avg(base_value) AS new_mean
    FROM (
        SELECT *, CASE WHEN quality = 'good' AND value BETWEEN coalesce(min_value, value)
                       AND coalesce(max_value, value) THEN value * factor + shift END AS base_value
        FROM merged_points LEFT JOIN unit_rules USING (observed_property, unit)
    )
    GROUP BY ALL HAVING bool_or(action <> 'kept')
)
SELECT sensor_id, hour_start, coalesce(old_points, 0) AS old_points, old_mean, new_points, new_mean
FROM new_hours LEFT JOIN old_hours USING (sensor_id, hour_start)
