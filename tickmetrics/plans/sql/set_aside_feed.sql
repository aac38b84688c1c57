-- Feed events missing symbol, trade id or trade time.
SELECT * FROM feed_events WHERE symbol IS NULL OR trade_id IS NULL OR trade_time IS NULL
