SELECT sensor_id, instant, count(*) AS copies, count(DISTINCT batch_id) AS batches,
       count(DISTINCT value) AS distinct_values, distinct_values > 1 AS conflict,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       last(value ORDER BY batch_id, pos) FILTER (isfinite(value)) AS kept_value
FROM timed_readings
GROUP BY sensor_id, instant HAVING copies > 1
