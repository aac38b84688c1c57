-- Newest window start per metric with its UTC display text.
WITH t AS (
  SELECT 'volume' AS metric, (SELECT max(timestamp) FROM volume_bars) AS timestamp
  UNION ALL SELECT 'price', (SELECT max(timestamp) FROM price_bars)
  UNION ALL SELECT 'volatility', (SELECT max(timestamp) FROM volatility_bars)
  UNION ALL SELECT 'vwap', (SELECT max(timestamp) FROM vwap_bars))
SELECT metric, timestamp,
       CASE WHEN timestamp IS NULL THEN 'Never'
            ELSE strftime(epoch_ms(timestamp), '%Y-%m-%d %H:%M:%S') || ' UTC' END AS time_text
FROM t
