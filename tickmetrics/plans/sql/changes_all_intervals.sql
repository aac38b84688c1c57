-- Price and volume changes per symbol for every supported interval at the newest price window.
WITH n AS (SELECT max(timestamp) AS t FROM price_bars),
iv(interval, ms) AS (VALUES ('1m', 60000), ('5m', 300000), ('15m', 900000), ('30m', 1800000), ('1h', 3600000)),
p AS (SELECT symbol, timestamp, rolling_avg_price AS v FROM price_bars, n
      WHERE timestamp BETWEEN n.t - 7200000 AND n.t QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
q AS (SELECT symbol, timestamp, total_trade_volume AS v FROM volume_bars, n
      WHERE timestamp BETWEEN n.t - 7200000 AND n.t QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
pe AS (SELECT iv.interval, symbol, arg_min_null(v, timestamp) AS e, arg_max_null(v, timestamp) AS l
       FROM p, iv, n WHERE p.timestamp >= n.t - 2 * iv.ms GROUP BY iv.interval, symbol),
qe AS (SELECT iv.interval, symbol, arg_min_null(v, timestamp) AS e, arg_max_null(v, timestamp) AS l
       FROM q, iv, n WHERE q.timestamp >= n.t - 2 * iv.ms GROUP BY iv.interval, symbol)
SELECT pe.interval, pe.symbol,
       CASE WHEN pe.e <> 0 THEN (pe.l - pe.e) / pe.e * 100 END AS price_change,
       CASE WHEN qe.e <> 0 THEN (qe.l - qe.e) / qe.e * 100 END AS volume_change
FROM pe LEFT JOIN qe USING (interval, symbol)
