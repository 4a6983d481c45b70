-- Each request with its JSON document, which is null if the body is no JSON.
SELECT *, coalesce(json_type(document, '$.readings') = 'ARRAY', false) AS well_formed
FROM (SELECT *, try_cast(body AS JSON) AS document FROM envelopes)
