WITH logs AS (SELECT DISTINCT log_id, ts, success, message FROM service_logs),
words AS (SELECT log_id, ts, success, UNNEST(STRING_SPLIT(message, ' ')) AS word, GENERATE_SUBSCRIPTS(STRING_SPLIT(message, ' '), 1) AS position FROM logs),
fixed AS (SELECT position, word FROM words GROUP BY ALL HAVING COUNT(*) * 100 >= (SELECT COUNT(*) FROM logs)),
templates AS (
  SELECT log_id, ts, success, STRING_AGG(CASE WHEN f.word IS NULL THEN '<*>' ELSE w.word END, ' ' ORDER BY position) AS template
  FROM words w LEFT JOIN fixed f USING (position, word) GROUP BY ALL
)
SELECT template, COUNT(*) AS messages, COUNT(*) FILTER (NOT success) AS failures, MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM templates GROUP BY ALL
