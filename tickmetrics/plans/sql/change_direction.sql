-- Up/down class of the 5m price and volume changes.
WITH n AS (SELECT max(timestamp) AS t FROM price_bars),
p AS (SELECT symbol, timestamp, rolling_avg_price AS v FROM price_bars, n
      WHERE timestamp BETWEEN n.t - 600000 AND n.t QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
q AS (SELECT symbol, timestamp, total_trade_volume AS v FROM volume_bars, n
      WHERE timestamp BETWEEN n.t - 600000 AND n.t QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
pe AS (SELECT symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
              arg_min_null(v, timestamp) AS e, arg_max_null(v, timestamp) AS l FROM p GROUP BY symbol),
qe AS (SELECT symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
              arg_min_null(v, timestamp) AS e, arg_max_null(v, timestamp) AS l FROM q GROUP BY symbol), c AS (SELECT pe.symbol,
       CASE WHEN pe.e <> 0 THEN (pe.l - pe.e) / pe.e * 100 END AS price_change,
       CASE WHEN qe.e <> 0 THEN (qe.l - qe.e) / qe.e * 100 END AS volume_change
FROM pe LEFT JOIN qe USING (symbol))
SELECT symbol, CASE WHEN price_change >= 0 THEN 'up' WHEN price_change < 0 THEN 'down' END AS price_direction, CASE WHEN volume_change >= 0 THEN 'up' WHEN volume_change < 0 THEN 'down' END AS volume_direction FROM c
