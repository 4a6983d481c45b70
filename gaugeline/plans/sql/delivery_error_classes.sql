SELECT coalesce(status_code, 0) AS status,
       trim(regexp_replace(regexp_replace(
           translate(coalesce(transport_error, response_text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS signature,
       count(*) AS attempts, count(DISTINCT sensor_id) AS sensors,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM logged_attempts WHERE NOT ok
GROUP BY ALL
