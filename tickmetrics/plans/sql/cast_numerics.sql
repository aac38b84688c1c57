-- Feed price and quantity text next to their parsed doubles.
SELECT symbol, trade_id, price AS price_text, quantity AS quantity_text,
  CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(price, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(price, ' 	
') AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(quantity, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(quantity, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(quantity, ' 	
') AS DOUBLE) END AS quantity
FROM feed_events
