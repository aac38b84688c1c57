-- Hourly candles; hours without trades repeat the close before them for up to a day.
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
FROM c WHERE reason IS NULL),
p AS (SELECT *, ms - ms % 3600000 AS start,
  row_number() OVER (PARTITION BY symbol, ms - ms % 3600000 ORDER BY ms, trade_id NULLS FIRST, price) AS nth,
  row_number() OVER (PARTITION BY symbol, ms - ms % 3600000 ORDER BY ms DESC, trade_id DESC NULLS LAST, price DESC) AS nth_last
  FROM d WHERE price IS NOT NULL),
k AS (SELECT symbol, start, max(price) FILTER (nth = 1) AS o, max(price) AS h, min(price) AS l,
  max(price) FILTER (nth_last = 1) AS c, count(*) AS n, coalesce(sum(quantity), 0) AS v,
  coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS t FROM p GROUP BY ALL),
g AS (SELECT *, lead(start) OVER (PARTITION BY symbol ORDER BY start) AS next FROM k)
SELECT symbol, start AS timestamp, o AS open, h AS high, l AS low, c AS close, n AS trades, v AS volume, t AS taker_buy_volume FROM g
UNION ALL
SELECT symbol, unnest(range(start + 3600000, next, 3600000)), c, c, c, c, 0, 0, 0 FROM g WHERE next - start <= 86400000
