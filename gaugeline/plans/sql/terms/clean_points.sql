-- The good points within the limits of their rule.
SELECT p.*, base_unit, value * factor + shift AS base_value
FROM sensor_points p JOIN unit_rules USING (observed_property, unit)
WHERE quality = 'good' AND value BETWEEN coalesce(min_value, value) AND coalesce(max_value, value)
