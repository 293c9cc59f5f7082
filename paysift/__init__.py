"""paysift: payment pattern detection on Spark.

The package ingests a chunked payment feed, keeps a deduplicated store of
transactions and a snapshot of customer weights, evaluates three detection
rules (UPGRADE, CHILD, DEI-NEEDED), records each finding once and exports the
findings as small CSV files. Reports over transactions, findings and producer
progress are plain DataFrame functions.

Layout:

* ``paysift.sources``   -- reading the feed tables, CSV chunk files and exports
* ``paysift.functions`` -- column expressions (parsing, ordinals, percentiles)
* ``paysift.operators`` -- DataFrame -> DataFrame building blocks
* ``paysift.plans``     -- runnable jobs and reports over a folder of tables
* ``paysift.streaming`` -- Structured Streaming consumer and live reports
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
