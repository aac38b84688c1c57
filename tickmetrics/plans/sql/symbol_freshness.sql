-- Per metric and symbol: newest window, newest batch, lag behind the newest price window.
WITH n AS (SELECT max(timestamp) AS t FROM price_bars),
f AS (
  SELECT 'volume' AS metric, symbol, max(timestamp) AS latest_timestamp, max(batch_id) AS last_batch FROM volume_bars GROUP BY symbol
  UNION ALL SELECT 'price', symbol, max(timestamp), max(batch_id) FROM price_bars GROUP BY symbol
  UNION ALL SELECT 'volatility', symbol, max(timestamp), max(batch_id) FROM volatility_bars GROUP BY symbol
  UNION ALL SELECT 'vwap', symbol, max(timestamp), max(batch_id) FROM vwap_bars GROUP BY symbol)
SELECT f.metric, f.symbol, f.latest_timestamp, f.last_batch, n.t - f.latest_timestamp AS lag_ms FROM f, n
