-- The clean points of installed sensors.
SELECT * FROM clean_points JOIN installations USING (sensor_id)
