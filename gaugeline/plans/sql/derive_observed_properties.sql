SELECT observed_property AS property_key, row_number() OVER (ORDER BY first_seen) AS seen_rank,
       name, definition, description
FROM (SELECT observed_property, min((batch_id, pos)) AS first_seen FROM readings GROUP BY ALL)
JOIN property_entities USING (observed_property)
