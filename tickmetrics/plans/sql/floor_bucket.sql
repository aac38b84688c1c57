-- Distinct volume window starts with their 5-minute bucket.
SELECT DISTINCT timestamp, timestamp - ((timestamp % 300000) + 300000) % 300000 AS bucket FROM volume_bars
