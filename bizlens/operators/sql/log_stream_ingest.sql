SELECT DISTINCT *, CAST(ts AS DATE) AS event_date FROM service_logs
