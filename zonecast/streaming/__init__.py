"""Structured Streaming jobs over a landing feed of trip files.

The feed is a folder to which trip records are delivered as Parquet files, in
landing (``ingested_at``) order.  Every job keeps its progress in a checkpoint
folder, so it can be stopped and restarted without skipping or repeating
input, and writes through an exactly-once sink: the file sink, or a
``foreachBatch`` writer whose output for a micro-batch is the same if that
batch is replayed.
"""
