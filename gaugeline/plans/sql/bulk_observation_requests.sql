SELECT datastream_id, utc_day, chunk_no, count(*) AS observations, min(instant) AS first_instant,
       max(instant) AS last_instant,
       list({phenomenonTime: phenomenon_time, result: value, resultQuality: quality}
            ORDER BY instant, batch_id, pos) AS entries
FROM (
    SELECT *, instant::DATE AS utc_day,
           (row_number() OVER (PARTITION BY datastream_id, instant::DATE
                               ORDER BY instant, batch_id, pos) - 1) // 50 AS chunk_no
    FROM deliverable_readings
)
GROUP BY ALL
