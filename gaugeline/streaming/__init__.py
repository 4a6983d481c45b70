"""Structured Streaming jobs. Each takes streams and a ``JobOutput`` and returns the running query.

Readings must be processed even if they arrive days late or have incorrect timestamps, so no job
sets a watermark on measurement time. State that would therefore grow without bound is kept in the
job's own tables instead of Spark's state store. These tables are partitioned by day, and each
micro-batch reads only the days it affects.

Each micro-batch writes its own run and reads state as it was before that run. Replay after a crash
is therefore idempotent: it only writes the run's missing output.
"""
