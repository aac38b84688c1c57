-- KORAUSDT volume series as chart points numbered by time.
WITH b AS (SELECT timestamp, total_trade_volume AS value FROM volume_bars WHERE symbol = 'KORAUSDT' QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
r AS (SELECT timestamp - timestamp % 300000 AS bucket,
             avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
      FROM b GROUP BY ALL),
s AS (SELECT * FROM r ORDER BY bucket DESC LIMIT 100)
SELECT bucket AS timestamp, avg_value AS value, max_value AS max, min_value AS min,
       row_number() OVER (ORDER BY bucket) AS position
FROM s
