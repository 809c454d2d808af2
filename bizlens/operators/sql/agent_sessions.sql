WITH r AS (SELECT DISTINCT log_id, ts, success, operation, dimensions FROM service_logs),
s AS (
  SELECT *, json_extract_string(dimensions, '$.session_id') AS session_id FROM r
  WHERE json_valid(dimensions) AND json_type(dimensions) = 'OBJECT'
    AND json_type(dimensions, '$.session_id') = 'VARCHAR'
)
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE success = false) AS failures,
       list_sort(list(DISTINCT operation)) AS tools
FROM s WHERE session_id <> '' GROUP BY session_id
