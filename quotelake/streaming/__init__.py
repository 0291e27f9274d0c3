"""Structured Streaming jobs that keep the lake's tables up to date.

These jobs never drop late data, so they cannot use watermarks to evict state. Permanent state is
instead stored in date-partitioned tables, and each micro-batch reads only the affected partitions.
Spark's state store holds only state that does not grow over time. All writes are idempotent, which
turns the at-least-once delivery of `foreachBatch` into effectively exactly-once processing.

Each job's checkpoint is stored in the lake alongside its tables. Keep or delete them together.
"""
