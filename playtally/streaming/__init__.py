"""Structured Streaming jobs that incrementally update tables as telemetry arrives.

Rounds can arrive days late or be redelivered at any time, and each must be counted exactly once.
A watermark would drop late rounds, and a state store without one would grow unbounded and skew the
guest login's rows onto one task. The streams are therefore stateless. Each micro-batch reads only
the date partitions it affects and appends its results to merge-on-read tables. Every step is
idempotent, so a batch can safely be replayed after a restart.
"""
