-- Latest revision of every stored window, all four metrics in long form.
WITH
vol AS (SELECT symbol, timestamp, total_trade_volume AS value, batch_id FROM volume_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
pri AS (SELECT symbol, timestamp, rolling_avg_price AS value, batch_id FROM price_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
vty AS (SELECT symbol, timestamp, price_volatility AS value, batch_id FROM volatility_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
vwp AS (SELECT symbol, timestamp, vwap AS value, batch_id FROM vwap_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1)
SELECT 'volume' AS metric, * FROM vol
UNION ALL SELECT 'price', * FROM pri
UNION ALL SELECT 'volatility', * FROM vty
UNION ALL SELECT 'vwap', * FROM vwp
