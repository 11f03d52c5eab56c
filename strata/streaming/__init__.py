"""Structured Streaming versions of the ingest, state and monitoring jobs.

Landed change files are read with the file source; every job keeps its
progress in a checkpoint folder, so a stopped query restarts where it ended
with nothing lost and nothing written twice.  Jobs that must update earlier
results when late records land (current state, window counts, sessions) use
``foreachBatch`` with idempotent, partition-scoped overwrites instead of
watermarks, because lateness here has no bound.
"""
