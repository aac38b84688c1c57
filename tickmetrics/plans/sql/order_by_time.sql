-- Latest price bars numbered per symbol by window start.
WITH b AS (SELECT symbol, timestamp, rolling_avg_price FROM price_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1)
SELECT symbol, timestamp, rolling_avg_price,
       row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS position
FROM b
