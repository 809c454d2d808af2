SELECT DISTINCT * FROM service_logs
WHERE (layer IN ('agent', 'tool') AND ts >= TIMESTAMPTZ '2026-06-15 00:00:00+00' - INTERVAL 30 DAY)
   OR (layer = 'gateway' AND ts >= TIMESTAMPTZ '2026-06-15 00:00:00+00' - INTERVAL 90 DAY)
   OR (layer = 'sql' AND ts >= TIMESTAMPTZ '2026-06-15 00:00:00+00' - INTERVAL 14 DAY
       AND (success = false OR duration_ms > 1000))
