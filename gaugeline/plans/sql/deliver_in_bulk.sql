-- The stand-in server takes every request, but not the entries whose digest starts with 0.
SELECT batch_id, pos, sensor_id, datastream_id, 201 AS status_code,
       if(digest >= '1', digest, NULL) AS observation_id, digest >= '1' AS ok
FROM (SELECT *, md5(datastream_id || phenomenon_time)[:8] AS digest FROM deliverable_readings)
