-- Newest volume window and whether it is new to a poller that has seen nothing.
SELECT max(timestamp) AS latest_timestamp, max(timestamp) IS NOT NULL AS has_new FROM volume_bars
