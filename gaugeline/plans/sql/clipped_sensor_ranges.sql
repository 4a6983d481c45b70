WITH RECURSIVE clipped AS (
    SELECT sensor_id, unit, count(*) AS points, 0 AS rounds, list(value) AS remaining
    FROM sensor_points GROUP BY sensor_id, unit
    UNION ALL
    SELECT sensor_id, unit, points, rounds + 1, inliers
    FROM (
        SELECT *, [v FOR v IN remaining IF abs(v - mean) <= 3 * deviation] AS inliers
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation
              FROM clipped WHERE rounds < 10 AND list_min(remaining) < list_max(remaining))
    )
    WHERE len(inliers) < len(remaining)
)
SELECT sensor_id, unit, points, len(remaining) AS kept, rounds, list_avg(remaining) AS mean_value,
       list_min(remaining) AS low_value, list_max(remaining) AS high_value
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id, unit)
