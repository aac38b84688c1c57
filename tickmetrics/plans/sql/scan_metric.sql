-- Latest revision per (symbol, timestamp) of the volume table.
SELECT * FROM volume_bars QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY batch_id DESC) = 1
