"""DataFrame -> DataFrame operators over posted ledger tables."""
