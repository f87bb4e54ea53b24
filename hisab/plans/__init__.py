"""End-to-end jobs: read ledger tables from a folder, compose operators, return or write results."""
