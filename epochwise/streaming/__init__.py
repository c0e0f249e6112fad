"""Structured Streaming jobs that keep derived tables current as rows arrive.

Each job reads a folder of arriving Parquet files, keeps its state in Spark's
checkpointed state store, and writes every micro-batch's changed rows to
``<table_dir>/batch=<id>``.  A replayed micro-batch after a restart rewrites its
own folder, so the sink is idempotent; readers resolve the latest row per key
(merge on read).
"""
