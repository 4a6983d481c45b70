-- The archived points after the valid requests have been merged in.
SELECT sensor_id, instant, batch_id, observed_property, unit, value, quality,
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_key > count_if(is_new) OVER same_key
            THEN 'updated' ELSE 'inserted' END AS action
FROM (SELECT *, false AS is_new FROM sensor_points
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM incoming_readings)
WINDOW same_key AS (PARTITION BY sensor_id, instant)
QUALIFY row_number() OVER (same_key ORDER BY is_new DESC, batch_id DESC, pos DESC) = 1
