"""Structured Streaming jobs: continuous ledger consolidation, operator totals and detail lookups.

Every job uses foreachBatch with a checkpoint location. Each micro-batch
writes only into its own `batch_id=N` partition with dynamic overwrite,
so a batch replayed after a failure rewrites the same files and nothing
is lost or counted twice.
"""
