"""Structured Streaming jobs over arriving posts.

Every job reads posts with the explicit post schema, keeps its progress in
a checkpoint folder and writes exactly once: file sinks log their commits,
and foreachBatch writers put each micro-batch in its own ``batch_id``
partition with a dynamic overwrite, so a batch replayed after a failure
replaces itself instead of counting twice.
"""
