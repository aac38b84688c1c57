-- Distinct symbols of the volume table.
SELECT DISTINCT symbol FROM volume_bars
