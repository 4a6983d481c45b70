SELECT batch_id, 'preview' AS mode,
       if(base IS NULL, 'Nothing was sent, because no observation server is configured.',
          'Nothing was sent. Register the sensors or configure a datastream map first.') AS message,
       {connector: connector, mode: if(base IS NULL, 'preview', 'live'),
        observations_endpoint: base || '/Observations', readings: readings, payloads: payloads}
       AS preview
FROM configured_requests JOIN request_previews USING (batch_id)
WHERE base IS NULL OR NOT has_datastreams
