"""Structured Streaming jobs that keep tables current as rows arrive.

Every job reads its inputs with the file stream source (new files in a
landing folder become new rows), keeps its progress in a checkpoint folder on
shared storage, and writes each micro-batch idempotently: a batch replayed
after a failure overwrites its own output instead of adding to it.  Stopping
and restarting a job with the same folders therefore neither loses nor
repeats rows.
"""
