-- One message per tracked feed event, routed to its symbol's topic.
SELECT 'trades_' || lower(symbol) AS topic, trade_id, encode(CAST(json_object('tradeTime', trade_time, 'symbol', symbol, 'price', price, 'quantity', quantity, 'isBuyerMaker', is_buyer_maker, 'maker', maker, 'tradeId', trade_id) AS VARCHAR)) AS value
FROM feed_events WHERE symbol IN (SELECT symbol FROM symbols WHERE tracked)
