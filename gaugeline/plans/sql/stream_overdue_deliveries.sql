SELECT r.batch_id, r.pos, r.sensor_id, received_at + INTERVAL 10 MINUTE AS deadline,
       count(response_id) AS failed_attempts
FROM deliverable_readings r
LEFT JOIN logged_attempts a ON a.batch_id = r.batch_id AND a.pos = r.pos
      AND sent_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) FILTER (ok) = 0
