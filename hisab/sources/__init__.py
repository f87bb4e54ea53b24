"""Readers and writers: ledger tables, ledger files (JSON and CSV), published tables."""
