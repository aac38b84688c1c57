-- Broker messages that cannot become trades, with the first failing reason.
WITH m AS (SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM trade_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM m),
c AS (SELECT *,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN txt IS NULL THEN 'not_utf8'
       WHEN js IS NULL THEN 'not_json'
       WHEN json_type(js) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(js, '$.tradeTime') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_trade_time'
       WHEN coalesce(json_type(js, '$.symbol') <> 'VARCHAR', true) THEN 'no_symbol'
  END AS reason FROM j)
SELECT topic, "partition", "offset", "timestamp", value AS raw_value, reason FROM c WHERE reason IS NOT NULL
