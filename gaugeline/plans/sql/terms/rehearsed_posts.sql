-- What the stand-in server would answer to each archived reading.
SELECT *, CASE md5(sensor_id || phenomenon_time)[1] WHEN '0' THEN 500 WHEN '1' THEN NULL
           ELSE 201 END
       AS answer
FROM timed_readings
