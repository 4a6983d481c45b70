-- Every archived reading with its defaults, its UTC instant and its time as text.
SELECT * REPLACE (coalesce(quality, 'good') AS quality,
                  coalesce(thing_name, 'Wastewater Treatment Demo') AS thing_name),
       event_time - to_minutes(CASE
           WHEN regexp_full_match(utc_offset, '[+-]\d\d:\d\d')
           THEN (utc_offset[1] || '1')::INT * (utc_offset[2:3]::INT * 60 + utc_offset[5:6]::INT)
           ELSE 0 END) AS instant,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || coalesce(utc_offset, '') AS phenomenon_time
FROM readings
