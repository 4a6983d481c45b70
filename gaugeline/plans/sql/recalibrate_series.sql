WITH usable AS (
    SELECT sensor_id, checked_at, shown_value / reference_value AS ratio
    FROM field_checks
    WHERE isfinite(shown_value) AND isfinite(reference_value) AND reference_value <> 0
      AND ratio BETWEEN 0.5 AND 2
    QUALIFY row_number() OVER (PARTITION BY sensor_id, checked_at ORDER BY check_id DESC) = 1
)
SELECT p.sensor_id, instant, base_unit, base_value AS raw_value,
       coalesce(a.ratio + (b.ratio - a.ratio) * (epoch_us(instant) - epoch_us(a.checked_at))
                    / (epoch_us(b.checked_at) - epoch_us(a.checked_at)), a.ratio, 1) AS gain,
       CASE WHEN a.ratio IS NULL THEN 'unchecked' WHEN b.ratio IS NULL THEN 'carried'
            ELSE 'interpolated' END AS basis,
       raw_value / gain AS corrected_value
FROM clean_points p
ASOF LEFT JOIN usable a ON a.sensor_id = p.sensor_id AND a.checked_at <= instant
ASOF LEFT JOIN usable b ON b.sensor_id = p.sensor_id AND b.checked_at > instant
