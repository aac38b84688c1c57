-- Feed events with symbol, trade id and trade time present, all columns unchanged.
SELECT * FROM feed_events WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time IS NOT NULL
