-- Every message of every topic once, repeats kept.
SELECT topic, "partition", "offset", "timestamp", value FROM trade_messages
