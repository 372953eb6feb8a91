"""Readers and writers: stored tables, clock series, evaluation logs and idempotent table sinks."""
