-- Revision audit of every stored volume window.
SELECT symbol, timestamp,
       count(*) AS stored_rows,
       count(DISTINCT batch_id) AS revisions,
       min(batch_id) AS first_batch,
       max(batch_id) AS last_batch,
       arg_min(trade_count, batch_id) AS first_count,
       arg_max(trade_count, batch_id) AS final_count
FROM volume_bars GROUP BY symbol, timestamp
