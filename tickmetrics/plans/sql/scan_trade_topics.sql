-- Envelope of the messages on every tracked topic.
SELECT topic, "partition", "offset", "timestamp", value FROM trade_messages
WHERE topic IN (SELECT topic FROM symbols WHERE tracked)
