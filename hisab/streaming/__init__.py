"""Structured Streaming jobs over the entry logs and ledger files."""
