"""candlewick: Spark-native analytics for crypto market-data feeds.

The package turns raw broker snapshot messages, stored listing pages and
downloaded price-history files into typed tick tables, builds
open/high/low/close candles with one function in batch and in Structured
Streaming, and answers the comparison, snapshot, growth and history
questions of a market dashboard as composable ``DataFrame -> DataFrame``
operators.

Layout:

* ``functions``  column expressions (parsing, labels, encodings)
* ``operators``  DataFrame transforms (ingest, candles, latest rows, ...)
* ``sources``    readers and writers (tables, messages, history, pages)
* ``plans``      whole jobs over a data folder, one per question
* ``streaming``  continuous jobs built from the same operators
* ``cli``        ``python -m candlewick JOB DATA_DIR OUTPUT`` runs one job
"""

__version__ = "0.1.0"
