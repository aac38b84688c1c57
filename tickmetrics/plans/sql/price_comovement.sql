-- Correlations of one-minute price changes, in the same minute and with the follower a minute later.
WITH b AS (SELECT DISTINCT symbol, "timestamp" AS t, rolling_avg_price AS p FROM price_bars
  QUALIFY batch_id = max(batch_id) OVER (PARTITION BY symbol, "timestamp")),
k AS (SELECT * FROM b WHERE isfinite(p) AND p > 0),
c AS (SELECT n.symbol, n.t, n.p / o.p - 1 AS x FROM k n JOIN k o ON o.symbol = n.symbol AND o.t = n.t - 60000),
s AS (SELECT a.symbol AS leader, b.symbol AS follower, count(*) AS n,
  CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
  FROM c a JOIN c b ON a.t = b.t AND a.symbol <> b.symbol GROUP BY ALL),
l AS (SELECT a.symbol AS leader, b.symbol AS follower, count(*) AS n,
  CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
  FROM c a JOIN c b ON b.t = a.t + 60000 AND a.symbol <> b.symbol GROUP BY ALL)
SELECT leader, follower, coalesce(s.n, 0) AS same_minutes, s.r AS same_correlation, coalesce(l.n, 0) AS lead_minutes, l.r AS lead_correlation
FROM s FULL JOIN l USING (leader, follower)
