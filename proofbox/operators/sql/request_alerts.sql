-- Slow and error alerts from the log of web requests.
WITH r AS (
  SELECT id AS request_id, created AS ts, method, path, status, elapsed_ms / 1000 AS elapsed_seconds, error
  FROM inbox WHERE record = 'request_log'
)
SELECT request_id, ts, 'slow' AS kind, method, path,
       concat_ws(' ', 'Slow request:', method, path, 'took', CAST(ROUND(elapsed_seconds, 2) AS VARCHAR) || 's') AS message,
       ROUND(elapsed_seconds, 2) AS elapsed_seconds FROM r WHERE elapsed_seconds > 3.0
UNION ALL
SELECT request_id, ts, 'error', method, path, substring(COALESCE(error, ''), 1, 200), ROUND(elapsed_seconds, 2) FROM r WHERE status >= 500
