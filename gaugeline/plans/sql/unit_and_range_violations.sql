SELECT batch_id, pos, sensor_id, observed_property, unit, if(isfinite(value), value, NULL) AS value,
       violation, CASE violation WHEN 'too_low' THEN min_value WHEN 'too_high' THEN max_value END
           AS limit_value
FROM (
    SELECT *, CASE WHEN NOT isfinite(value) THEN 'not_finite'
                   WHEN observed_property NOT IN (SELECT observed_property FROM unit_rules)
                   THEN 'unknown_property'
                   WHEN rule_id IS NULL THEN 'unknown_unit'
                   WHEN value < min_value THEN 'too_low'
                   WHEN value > max_value THEN 'too_high' END AS violation
    FROM readings LEFT JOIN unit_rules USING (observed_property, unit)
)
WHERE violation IS NOT NULL
