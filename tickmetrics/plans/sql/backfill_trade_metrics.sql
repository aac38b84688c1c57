-- Backfilled one-minute bars from all landed messages.
WITH m AS (SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM trade_messages WHERE topic IN (SELECT topic FROM symbols WHERE tracked)),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM m),
c AS (SELECT *,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN txt IS NULL THEN 'not_utf8'
       WHEN js IS NULL THEN 'not_json'
       WHEN json_type(js) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(js, '$.tradeTime') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_trade_time'
       WHEN coalesce(json_type(js, '$.symbol') <> 'VARCHAR', true) THEN 'no_symbol'
  END AS reason FROM j),
d AS (SELECT topic, "partition", "offset", "timestamp",
  json_extract_string(js, '$.symbol') AS symbol,
  CASE WHEN json_type(js, '$.tradeId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.tradeId') AS BIGINT) END AS trade_id,
  CAST(json_extract_string(js, '$.tradeTime') AS BIGINT) AS ms,
  CASE WHEN regexp_full_match(json_extract_string(js, '$.price'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(json_extract_string(js, '$.price'), ' 	

') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(js, '$.price'), ' 	

') AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(json_extract_string(js, '$.quantity'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(json_extract_string(js, '$.quantity'), ' 	

') AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(js, '$.quantity'), ' 	

') AS DOUBLE) END AS quantity,
  CASE WHEN json_type(js, '$.isBuyerMaker') = 'BOOLEAN' THEN json_extract_string(js, '$.isBuyerMaker') = 'true' END AS is_buyer_maker,
  CASE WHEN json_type(js, '$.maker') = 'BOOLEAN' THEN json_extract_string(js, '$.maker') = 'true' END AS maker
FROM c WHERE reason IS NULL)
SELECT symbol, ms - ms % 60000 AS timestamp,
  count(*) AS trade_count,
  sum(quantity) AS total_trade_volume,
  avg(quantity) AS avg_trade_size,
  avg(price) AS rolling_avg_price,
  max(price) - min(price) AS price_momentum,
  stddev_samp(price) AS price_volatility,
  max(price) - min(price) AS price_range,
  CASE WHEN sum(quantity) <> 0 THEN sum(price * quantity) / sum(quantity) END AS vwap
FROM d GROUP BY ALL
