-- Latest bars of all four metrics regrouped into 5-minute buckets.
WITH
vol AS (SELECT symbol, timestamp, total_trade_volume AS value FROM volume_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
pri AS (SELECT symbol, timestamp, rolling_avg_price AS value FROM price_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
vty AS (SELECT symbol, timestamp, price_volatility AS value FROM volatility_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
vwp AS (SELECT symbol, timestamp, vwap AS value FROM vwap_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
a AS (SELECT 'volume' AS metric, * FROM vol UNION ALL SELECT 'price', * FROM pri
      UNION ALL SELECT 'volatility', * FROM vty UNION ALL SELECT 'vwap', * FROM vwp)
SELECT metric, symbol, timestamp - timestamp % 300000 AS bucket,
       avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
FROM a GROUP BY ALL
