SELECT log_id, ts, message, dimensions
FROM (SELECT DISTINCT log_id, ts, message, dimensions FROM service_logs
      WHERE contains(lower(message), 'tool_call'))
ORDER BY ts DESC, log_id LIMIT 20
