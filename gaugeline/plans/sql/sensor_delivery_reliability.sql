WITH marked AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY sensor_id ORDER BY response_id) AS successes,
           response_id = min(response_id) OVER (PARTITION BY sensor_id, batch_id, pos) AS is_first
    FROM logged_attempts
), streaks AS (
    SELECT *, count(*) FILTER (NOT ok) OVER (PARTITION BY sensor_id, successes) AS failures
               FROM marked
)
SELECT sensor_id, count(*) AS attempts, avg(ok::INT) AS success_rate,
       count(*) FILTER (is_first) AS readings,
       count(DISTINCT (batch_id, pos)) FILTER (ok) AS delivered,
       count(*) FILTER (is_first AND ok) AS first_try, max(failures) AS longest_failure_run,
       avg(latency_ms) AS mean_latency_ms
FROM streaks
GROUP BY sensor_id
