-- The ObservedProperty of each key that occurs in the archive or in a request.
SELECT observed_property,
       coalesce(array_to_string([
           upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
               replace(observed_property, '_', ' '), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
       ], ''), '') AS name,
       'https://example.org/observed-properties/' || observed_property AS definition,
       'Observed property for ' || observed_property || ' values' AS description
FROM (SELECT observed_property FROM readings UNION SELECT observed_property FROM typed_elements)
