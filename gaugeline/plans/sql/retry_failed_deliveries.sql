WITH failed AS (
    SELECT batch_id, pos, count(*) AS earlier_attempts,
           last(status_code ORDER BY response_id) AS last_status
    FROM logged_attempts GROUP BY ALL HAVING NOT bool_or(ok)
), retried AS (
    SELECT *, last_status BETWEEN 400 AND 499 AND last_status <> 429 AS is_permanent,
           [n FOR n IN [1, 2, 3, 4, 5] IF md5(sensor_id || phenomenon_time || n) >= '8'][1]
               AS success
    FROM deliverable_readings JOIN failed USING (batch_id, pos)
)
SELECT batch_id, pos, sensor_id, earlier_attempts,
       if(is_permanent, 0, coalesce(success, 5)) AS rounds,
       CASE WHEN is_permanent THEN last_status WHEN success IS NULL THEN 503 ELSE 201 END
           AS status_code,
       CASE WHEN is_permanent THEN 'permanent' WHEN success IS NULL THEN 'exhausted'
            ELSE 'delivered' END AS outcome
FROM retried
