"""Structured Streaming jobs over landed snapshots and raw CSV deliveries.

Each job reads a file stream, keeps its progress in a checkpoint, and writes
with ``foreachBatch`` in a way that makes a replayed micro-batch harmless:
either an idempotent merge, or an overwrite of a folder named after the batch's
epoch id, which Spark reuses for the same data when it replays a batch.
"""
