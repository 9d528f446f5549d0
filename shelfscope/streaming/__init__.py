"""Structured Streaming jobs that read from the landing directories.

Backfills must be processed regardless of age, so state cannot be expired with a watermark. The data
is also skewed: one SKU can make up a third of a batch, so no step may send all rows of a key to a
single task. The jobs therefore run batch DataFrame operations in ``foreachBatch``, where hot SKUs
are partially aggregated before the shuffle, and persist their state in Parquet tables, from which
each micro-batch reads only the partitions it needs.
"""
