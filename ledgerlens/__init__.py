"""ledgerlens: Spark jobs for quarterly health-plan expense ledgers.

The library turns raw ledger archives and operator registry snapshots into a
consolidated expense table, enriches it with the registry, validates company
tax ids, builds a small star schema and answers analytical and lookup
questions over it. Every job is a composition of DataFrame operations so
that Catalyst can push filters into the scans and plan the shuffles.
"""

__all__ = ["session"]
