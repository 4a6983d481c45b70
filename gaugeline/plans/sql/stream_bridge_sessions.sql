WITH marked AS (
    SELECT *, received_at - INTERVAL 90 MINUTE
              > lag(received_at) OVER (PARTITION BY bridge_id ORDER BY received_at) AS is_new
    FROM envelopes
)
SELECT bridge_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS requests,
       sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY bridge_id ORDER BY received_at)
    AS number
      FROM marked)
GROUP BY bridge_id, number
