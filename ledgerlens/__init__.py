"""ledgerlens: transaction-risk analytics on Spark.

The package profiles labelled mobile-money transactions, builds the same
leakage-safe features in batch and in Structured Streaming, trains and
validates class-weighted boosted trees on time-ordered folds, scores a live
transaction topic with per-destination state, lands scored rows into tables
without duplicates, and reconciles the live scores against batch scores.

Layout:

* ``functions``  column expressions shared by batch and streaming code
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``sources``    readers and writers for logs, exports, topics and staging
* ``streaming``  Structured Streaming jobs (stateful counts, scoring, landing)
* ``plans``      end-to-end jobs that read tables from a folder and return
                 a result ``DataFrame``
"""

__all__ = ["schema", "session"]
