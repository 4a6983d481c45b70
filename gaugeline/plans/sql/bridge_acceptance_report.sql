WITH verdicts AS (
    SELECT *, coalesce(n, 0) AS elements, coalesce(f, 0) AS faulty,
           well_formed AND faulty > 0 AS is_rejected
    FROM parsed_envelopes
    LEFT JOIN (SELECT batch_id, count(*) AS n FROM raw_elements GROUP BY ALL) USING (batch_id)
    LEFT JOIN (SELECT batch_id, count(DISTINCT pos) AS f FROM request_faults GROUP BY ALL)
    USING (batch_id)
)
SELECT bridge_id, received_at::DATE AS utc_day, count(*) AS requests,
       count(*) FILTER (faulty = 0) AS accepted, count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (is_rejected) AS rejected,
       sum(if(faulty = 0, elements, 0))::BIGINT AS accepted_readings,
       sum(if(is_rejected, faulty, 0))::BIGINT AS invalid_readings,
       sum(if(is_rejected, elements - faulty, 0))::BIGINT AS lost_readings
FROM verdicts
GROUP BY ALL
