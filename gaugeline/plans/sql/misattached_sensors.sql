SELECT sensor_id, thing_name AS own_thing, batch_thing, count(*) AS readings,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch_id
FROM (SELECT *, arg_min(thing_name, pos) OVER (PARTITION BY batch_id) AS batch_thing
      FROM timed_readings)
WHERE thing_name <> batch_thing
GROUP BY ALL
