"""Structured Streaming jobs that keep warehouse tables up to date.

Files can arrive days late and none may be dropped, so there is no watermark that would let Spark evict
state. Only the route window aggregation, which has few keys, uses Spark's state store. The other jobs keep
their state in date-partitioned tables, and each micro-batch rewrites only the affected partitions.

Spark retries interrupted micro-batches. Every job orders its writes so that retries are idempotent.
A checkpoint must therefore always be used with the namespace that its stream wrote to.
"""
