"""tickmetrics: exchange-trade analytics on Spark.

Decodes broker messages of exchange trades, computes per-symbol volume,
price-trend, volatility and VWAP bars over event-time windows (batch and
Structured Streaming), stores them as metric tables, and answers the
dashboard queries over those tables: interval rollups, freshness, and the
largest price and volume movers.

Subpackages:

* ``functions``  scalar column expressions (time, numbers, display text)
* ``sources``    readers for landed tables and topics, and idempotent sinks
* ``operators``  DataFrame -> DataFrame building blocks (decode, bars, rollups,
                 changes, deduplication, Bloom filter, forecasting)
* ``streaming``  Structured Streaming jobs and a batch model of their
                 micro-batch semantics
* ``plans``      end-to-end jobs, one function per query, taking a session
                 and the folder that holds the tables
"""

__version__ = "0.1.0"
