-- Every feed event reduced to the seven wire fields.
SELECT trade_time, symbol, price, quantity, is_buyer_maker, maker, trade_id FROM feed_events
