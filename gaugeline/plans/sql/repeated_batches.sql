SELECT batch_id, first(batch_id) OVER copies AS original_batch_id,
       row_number() OVER copies - 1 AS copy_no, len(content) AS readings,
       (arrival - first(arrival) OVER copies) / 1e6 AS delay_s
FROM (
    SELECT batch_id, epoch_us(min(received_at)) AS arrival,
           list((sensor_id, sensor_name, observed_property, unit, value, event_time, utc_offset,
                 quality, thing_name) ORDER BY pos) AS content
    FROM timed_readings GROUP BY batch_id
)
WINDOW copies AS (PARTITION BY content ORDER BY batch_id)
QUALIFY copy_no > 0
