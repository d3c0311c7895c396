"""Structured Streaming jobs that update tables incrementally.

Data can arrive days late and must still be processed, so no job drops rows behind a watermark. Spark's state store
holds only one entry per aircraft. State that grows over time is stored in tables partitioned by day or hour, and each
batch reads only the partitions it needs. Rows redelivered after a compaction or rebuild are handled idempotently.

Each job returns its running query. By default it processes the available data and stops; `every="1 minute"` keeps it
running. Checkpoints are stored in the namespace, so a restarted job resumes where it left off.
"""
