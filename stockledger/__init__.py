"""Supply-chain data work on Spark.

Validates purchase-order and receiving extracts, quarantines bad rows with an
auditable issue log, loads clean rows without duplicating them on a rerun,
keeps an append-only stock ledger with balances derived from it, and reports
on suppliers, open orders, receiving and stock.  Every operator is a function
from DataFrames to DataFrames; only the jobs in ``stockledger.plans.jobs`` and
``stockledger.streaming`` write tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
