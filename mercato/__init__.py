"""mercato: marketplace interaction analytics on Spark.

Users like (``AIME``), want (``VOUT``) or buy (``ACHAT``) products that sellers
offer.  This package turns those events into

* a user-product-seller interaction graph with vertex degrees and display-ready
  node and edge elements, in batch or kept incrementally by a stream, and
* event-time window metrics: per-action counts in tumbling windows, published
  as one JSON document per window, under a watermark when streaming.

Everything is expressed with DataFrame / Structured Streaming operators so that
the work is partitioned and shuffled by Spark.  Sub-packages:

``sources``    table readers, the JSON landing-file decoder and sinks
``functions``  column expressions (captions, sizes, window keys, JSON text)
``operators``  DataFrame -> DataFrame building blocks
``plans``      jobs that read stored tables and return one result each
``streaming``  checkpointed streaming queries and the two-query application
"""

__version__ = "0.1.0"
