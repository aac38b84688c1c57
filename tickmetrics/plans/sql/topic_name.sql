-- Derived topic name per symbol and whether it equals the stored topic.
SELECT symbol, 'trades_' || lower(symbol) AS topic_name, ('trades_' || lower(symbol)) = topic AS matches FROM symbols
