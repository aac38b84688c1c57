-- Consecutive arrivals on tracked topics more than five minutes apart.
WITH a AS (SELECT DISTINCT epoch_us("timestamp") AS t FROM trade_messages WHERE topic IN (SELECT topic FROM symbols WHERE tracked)),
g AS (SELECT lag(t) OVER (ORDER BY t) AS f, t AS u FROM a)
SELECT make_timestamptz(f) AS silent_from, make_timestamptz(u) AS silent_until, (u - f) // 1000 AS silent_ms,
  (SELECT count(*) FROM range(f // 60000000, u // 60000000 + 1) AS r(m) WHERE m * 60000000 >= f AND (m + 1) * 60000000 <= u) AS empty_windows
FROM g WHERE u - f > 300000000
