-- Latest volume bars regrouped into 5-minute buckets per symbol.
WITH b AS (SELECT symbol, timestamp, total_trade_volume AS value FROM volume_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1)
SELECT symbol, timestamp - timestamp % 300000 AS bucket,
       avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
FROM b GROUP BY ALL
