-- KORAUSDT one-minute volume chart with label and UTC time text, for a poller that has seen nothing.
WITH b AS (SELECT timestamp, total_trade_volume AS value FROM volume_bars WHERE symbol = 'KORAUSDT' QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
r AS (SELECT timestamp - timestamp % 60000 AS bucket,
             avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
      FROM b GROUP BY ALL),
s AS (SELECT * FROM r ORDER BY bucket DESC LIMIT 100)
SELECT bucket AS timestamp, avg_value AS value, max_value AS max, min_value AS min,
       'Trade Volume' AS label,
       strftime(epoch_ms(bucket), '%Y-%m-%d %H:%M:%S') || ' UTC' AS time_text
FROM s WHERE (SELECT max(timestamp) FROM volume_bars) IS NOT NULL
