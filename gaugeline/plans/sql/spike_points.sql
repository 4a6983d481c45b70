WITH windows AS (
    SELECT *, list(value) OVER (PARTITION BY sensor_id, unit ORDER BY instant
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around
    FROM sensor_points
), centred AS (
    SELECT *, list_sort(around)[6] AS local_median FROM windows WHERE len(around) = 11
)
SELECT sensor_id, instant, unit, value, local_median,
       list_sort([abs(other - local_median) FOR other IN around])[6] AS local_spread
FROM centred
WHERE local_spread > 0 AND abs(value - local_median) > 7.413 * local_spread
