"""trafficlens: vehicle position analytics on Spark.

Ingests JSON position reports from an HTTP feed, a Kafka topic and CSV
exports, tags each report with its administrative district through an
offline grid-cell geocoder (or a remote service), delivers the stream to a
date-partitioned Parquet archive and a SQL serving table, and reports speed by
vehicle type and the busiest districts.

Every job is a plain ``DataFrame -> DataFrame`` composition of built-in Spark
expressions, so the same code serves batch backfills and Structured
Streaming micro-batches.
"""

__version__ = "0.1.0"
