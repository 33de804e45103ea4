"""Structured Streaming versions of the batch jobs.

Each function takes a streaming DataFrame and returns a writer, to which the caller adds a checkpoint
location and a trigger.

Per-symbol state is stored in tables because Spark's state store would send all rows for a hot symbol
through one task. Each micro-batch is merged into its table using the same skew-resistant operators as
the batch jobs. The batch ID is committed with the data, so replayed batches are skipped.
"""
