SELECT sensor_id, min(instant) AS started_at, max(instant) AS ended_at, value, count(*) AS points,
       count(*) FILTER (quality <> 'good') AS flagged
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY instant)
              - row_number() OVER (PARTITION BY sensor_id, value ORDER BY instant) AS run
    FROM sensor_points
)
WHERE value <> 0
GROUP BY sensor_id, value, run HAVING points >= 6
