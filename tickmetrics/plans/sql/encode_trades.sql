-- Every normalised feed event as wire JSON text.
SELECT symbol, trade_id, CAST(json_object('tradeTime', trade_time, 'symbol', symbol, 'price', price, 'quantity', quantity, 'isBuyerMaker', is_buyer_maker, 'maker', maker, 'tradeId', trade_id) AS VARCHAR) AS value FROM feed_events
