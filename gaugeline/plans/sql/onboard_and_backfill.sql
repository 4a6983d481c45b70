SELECT sensor_id, if(digest >= '1', digest, NULL) AS datastream_id,
       count(*) FILTER (isfinite(value)) AS held,
       count(*) FILTER (isfinite(value) AND digest >= '1') AS sent,
       count(*) FILTER (isfinite(value) AND digest >= '1' AND answer = 201) AS succeeded
FROM (SELECT *, md5('Datastream:' || sensor_id) AS digest FROM rehearsed_posts)
ANTI JOIN mapped_sensors USING (sensor_id)
GROUP BY sensor_id, digest
