-- Price endpoints with volume endpoints attached (left join on symbol).
WITH n AS (SELECT max(timestamp) AS t FROM price_bars),
p AS (SELECT symbol, timestamp, rolling_avg_price AS v FROM price_bars, n
      WHERE timestamp BETWEEN n.t - 600000 AND n.t QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
q AS (SELECT symbol, timestamp, total_trade_volume AS v FROM volume_bars, n
      WHERE timestamp BETWEEN n.t - 600000 AND n.t QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
pe AS (SELECT symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
              arg_min_null(v, timestamp) AS e, arg_max_null(v, timestamp) AS l FROM p GROUP BY symbol),
qe AS (SELECT symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
              arg_min_null(v, timestamp) AS e, arg_max_null(v, timestamp) AS l FROM q GROUP BY symbol)
SELECT pe.symbol, pe.e AS earliest_price, pe.l AS latest_price, qe.e AS earliest_volume, qe.l AS latest_volume
FROM pe LEFT JOIN qe USING (symbol)
