-- Stored volume rows in the 5m lookback (2 x 300,000 ms) ending at the newest price window.
SELECT v.* FROM volume_bars v, (SELECT max(timestamp) AS t FROM price_bars) n
WHERE v.timestamp BETWEEN n.t - 600000 AND n.t
