"""Structured Streaming jobs on the ``car_info`` topic.

Each job decodes the same way as the batch jobs (the decoding is a pure
projection), writes through a checkpointed query, and can run every minute
(``processingTime``) or drain what is available and stop (``availableNow``)
for backfills and tests.
"""
