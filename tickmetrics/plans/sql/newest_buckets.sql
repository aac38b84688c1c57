-- Each symbol's 100 newest 5-minute volume buckets, numbered oldest first.
WITH b AS (SELECT symbol, timestamp, total_trade_volume AS value FROM volume_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1),
r AS (SELECT symbol, timestamp - timestamp % 300000 AS bucket,
             avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
      FROM b GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bucket DESC) AS rn FROM r)
SELECT symbol, bucket, avg_value, max_value, min_value,
       row_number() OVER (PARTITION BY symbol ORDER BY bucket) AS position
FROM k WHERE rn <= 100
