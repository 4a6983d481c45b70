-- Each element with its fields converted. A value or time that cannot be converted is null.
SELECT batch_id, pos, bridge_id, received_at, element,
       element ->> 'sensor_id' AS sensor_id,
       element ->> 'sensor_name' AS sensor_name,
       element ->> 'observed_property' AS observed_property,
       element ->> 'unit' AS unit,
       CASE WHEN json_type(element, '$.value') = 'BOOLEAN' THEN (value_text = 'true')::DOUBLE
            WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(value_text AS DOUBLE) END AS value,
       CASE WHEN unix_time BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(
                floor(unix_time * if(abs(unix_time) > 20000000000, 1000, 1000000))::BIGINT)
            WHEN parts.day >= '0001' THEN try_cast(
                parts.day || ' ' || coalesce(nullif(parts.minute, ''), '00:00')
                || coalesce(nullif(replace(parts.second[:10], ',', '.'), ''), ':00') AS TIMESTAMP)
            END AS event_time,
       CASE WHEN unix_time IS NOT NULL OR regexp_full_match(parts.zone, '[Zz]|.00:?00') THEN 'Z'
            WHEN parts.zone <> '' THEN parts.zone[:3] || ':' || parts.zone[-2:] END AS utc_offset,
       coalesce(element ->> 'quality', 'good') AS quality,
       coalesce(element ->> 'thing_name', 'Wastewater Treatment Demo') AS thing_name
FROM (
    SELECT *, regexp_replace(regexp_replace(element ->> 'value', '(\d)_(\d)', '\1\2', 'g'),
                             '(\d)_(\d)|^\s+|\s+$', '\1\2', 'g') AS value_text,
           CASE WHEN json_type(element, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR regexp_full_match(element ->> 'timestamp', '[+-]?\d+(\.\d+)?')
                THEN try_cast(element ->> 'timestamp' AS DECIMAL(28, 10)) END AS unix_time,
           regexp_extract(
               element ->> 'timestamp',
               '^(\d{4}-\d\d-\d\d)(?:[Tt ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:[.,]\d+)?)?'
               || '([Zz]|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?)?$',
               ['day', 'minute', 'second', 'zone']) AS parts
    FROM raw_elements
)
