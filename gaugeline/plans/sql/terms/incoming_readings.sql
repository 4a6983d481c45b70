-- The readings of the valid requests, with the stand-in server's answer to each.
SELECT * EXCLUDE (element),
       event_time - to_minutes(CASE
           WHEN utc_offset <> 'Z'
           THEN (utc_offset[1] || '1')::INT * (utc_offset[2:3]::INT * 60 + utc_offset[5:6]::INT)
           ELSE 0 END) AS instant,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || coalesce(utc_offset, '') AS phenomenon_time,
       CASE md5(sensor_id || phenomenon_time)[1] WHEN '0' THEN 500 WHEN '1' THEN NULL ELSE 201 END
           AS answer
FROM typed_elements SEMI JOIN valid_envelopes USING (batch_id)
