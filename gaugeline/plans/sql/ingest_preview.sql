SELECT batch_id, 'field link' AS connector, 'preview' AS mode,
       NULL::VARCHAR AS observations_endpoint, readings, payloads
FROM request_previews
