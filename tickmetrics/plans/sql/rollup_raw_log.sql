-- Every stored volume row regrouped into 5-minute buckets per symbol.
SELECT symbol, timestamp - timestamp % 300000 AS bucket,
       avg(total_trade_volume) AS avg_value, max(total_trade_volume) AS max_value,
       min(total_trade_volume) AS min_value, count(*) AS stored_rows
FROM volume_bars GROUP BY ALL
