-- The busy stand-in server holds some observations up but accepts all of them in the end.
SELECT batch_id, pos, sensor_id, datastream_id, 1 + overload_answers + outage_answers AS attempts,
       overload_answers, outage_answers, 201 AS status_code, 'delivered' AS outcome
FROM (
    SELECT *, (md5(sensor_id || phenomenon_time) LIKE '00%')::BIGINT AS overload_answers,
           3 * (md5(sensor_id || phenomenon_time) LIKE 'fff%')::BIGINT AS outage_answers
    FROM deliverable_readings
)
