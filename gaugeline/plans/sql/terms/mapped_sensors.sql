-- The registry entries with a usable id.
SELECT sensor_id, datastream_id FROM registry WHERE datastream_id <> ''
