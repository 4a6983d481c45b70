WITH sided AS (
    SELECT *, CASE WHEN value < min_value THEN 'low' WHEN value > max_value THEN 'high' END AS side
    FROM sensor_points LEFT JOIN unit_rules USING (observed_property, unit)
), runs AS (
    SELECT *, lead(instant) OVER (PARTITION BY sensor_id ORDER BY instant) AS next_instant,
           row_number() OVER (PARTITION BY sensor_id ORDER BY instant)
           - row_number() OVER (PARTITION BY sensor_id, side, rule_id ORDER BY instant) AS run
    FROM sided
)
SELECT sensor_id, min(instant) AS started_at, max(instant) AS ended_at, side, unit,
       count(*) AS points,
       if(side = 'low', min(value), max(value)) AS worst_value,
       last(next_instant ORDER BY instant) AS next_at
FROM runs WHERE side IS NOT NULL
GROUP BY sensor_id, side, rule_id, unit, run HAVING points >= 2
