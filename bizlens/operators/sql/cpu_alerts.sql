WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE cpu_percent IS NOT NULL),
e AS (
  SELECT resource_name, cpu_percent, to_timestamp(floor(epoch(ts) / 60) * 60 - 60 * t.i) AS window_start
  FROM s, range(0, 5) AS t(i)
)
SELECT resource_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS samples,
       avg(cpu_percent) AS avg_cpu, avg(cpu_percent) > 80 AS alert
FROM e GROUP BY resource_name, window_start
