"""Structured Streaming versions of the jobs, which handle late, duplicate and out-of-order rows.

To drop duplicates no matter how late they arrive, each stream tracks the keys it has seen in Spark's state store,
which is persisted in its checkpoint. A micro-batch looks up only its own keys there and never rereads the stream's
earlier output. Each write records its micro-batch ID, so replaying a batch after a restart is idempotent.
"""
