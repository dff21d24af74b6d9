"""DataFrame operators: validation, quarantine, staging, integrity audits, loading and the ledger."""
