"""Structured Streaming jobs over the raw feed.

Every job reads the raw feed lines as a file stream and processes micro-batches in
``foreachBatch``.  Outputs are written per batch id with partition overwrite, so a
batch that is replayed after a failure rewrites exactly its own output; together
with the query checkpoint this gives exactly-once results across stops and
restarts, whatever the batch sizes.
"""
