-- The volume log with each (symbol, timestamp, batch_id) stored once.
SELECT DISTINCT * FROM volume_bars
