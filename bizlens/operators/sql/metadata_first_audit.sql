WITH l AS (
  SELECT DISTINCT log_id, ts, operation, json_extract_string(dimensions, '$.session_id') AS session_id
  FROM (SELECT *, CASE WHEN json_valid(dimensions) THEN dimensions::JSON END AS d FROM service_logs WHERE layer = 'tool')
  WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.session_id') = 'VARCHAR' AND json_extract_string(d, '$.session_id') <> ''
),
m AS (SELECT session_id, min(ts) AS first FROM l WHERE operation = 'get_metadata' GROUP BY session_id)
SELECT session_id, min(ts), any_value(first), count(*), count(*) FILTER (first IS NULL OR ts <= first),
       count(*) FILTER (first IS NULL OR ts <= first) = 0
FROM l LEFT JOIN m USING (session_id) WHERE operation <> 'get_metadata' GROUP BY session_id
