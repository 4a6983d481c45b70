WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, sent_at) AS slot,
           coalesce(status_code BETWEEN 500 AND 599, true) AS is_fault
    FROM logged_attempts
), bad AS (
    SELECT slot, slot > lag(slot) OVER (ORDER BY slot) + INTERVAL 30 MINUTE AS is_new
    FROM slotted GROUP BY slot HAVING count_if(is_fault) >= 3 AND avg(is_fault::INT) >= 0.5
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at,
       count(DISTINCT slot) AS bad_slots, count(*) AS attempts,
       count(*) FILTER (is_fault) AS faults,
       count(DISTINCT sensor_id) FILTER (is_fault) AS sensors
FROM slotted
JOIN (SELECT slot, count(*) FILTER (is_new) OVER (ORDER BY slot) AS outage FROM bad) USING (slot)
GROUP BY outage
