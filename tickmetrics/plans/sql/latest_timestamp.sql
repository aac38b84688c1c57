-- Newest stored window start of the volume table.
SELECT max(timestamp) AS timestamp FROM volume_bars
