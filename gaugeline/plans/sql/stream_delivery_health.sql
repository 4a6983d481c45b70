SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start, count(*) AS attempts,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status_code IS NULL) AS no_answer,
       avg((NOT ok)::INT) AS failure_rate, avg(latency_ms) AS mean_latency_ms
FROM logged_attempts
GROUP BY ALL
