-- Each answer to a creation, once, with the id that it carries.
SELECT *, coalesce(iot_id, plain_id, location_id) AS entity_id
FROM (
    SELECT *, coalesce(status_code NOT BETWEEN 400 AND 599, false) AS ok,
           try_cast(response_text AS JSON) ->> '$."@iot.id"' AS iot_id,
           try_cast(response_text AS JSON) ->> '$.id' AS plain_id,
           trim(nullif(regexp_extract(location_header, '\(([^)]+)\)$', 1), ''), '''') AS location_id
    FROM (SELECT DISTINCT * FROM entity_responses)
)
