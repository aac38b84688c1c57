-- Per tracked topic, what became of its messages when all are read in one batch: none is late.
WITH m AS (SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt FROM trade_messages WHERE topic IN (SELECT topic FROM symbols WHERE tracked)),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM m),
c AS (SELECT *,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN txt IS NULL THEN 'not_utf8'
       WHEN js IS NULL THEN 'not_json'
       WHEN json_type(js) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(js, '$.tradeTime') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_trade_time'
       WHEN coalesce(json_type(js, '$.symbol') <> 'VARCHAR', true) THEN 'no_symbol'
  END AS reason FROM j)
SELECT s.topic, count(c.topic) AS messages, count(c.topic) FILTER (c.reason IS NULL) AS trades,
  count(c.reason) AS rejected, 0 AS late, count(c.topic) FILTER (c.reason IS NULL) AS counted
FROM (SELECT DISTINCT topic FROM symbols WHERE tracked) s LEFT JOIN c USING (topic) GROUP BY s.topic
