SELECT datastream_id,
       row_number() OVER (PARTITION BY datastream_id
                          ORDER BY instant DESC, batch_id DESC, pos DESC)::INT AS recency,
       sensor_id, instant, phenomenon_time, unit, value, quality
FROM sensor_points JOIN mapped_sensors USING (sensor_id)
QUALIFY recency <= 3
