-- The elements of the well-formed requests.
SELECT batch_id, (generate_subscripts(elements, 1) - 1)::INT AS pos, bridge_id, received_at,
       coalesce(unnest(elements), 'null'::JSON) AS element
FROM (SELECT *, document -> '$.readings[*]' AS elements FROM parsed_envelopes WHERE well_formed)
