"""Structured Streaming jobs: the actuals ledger and monthly fee totals kept up to date as rows arrive."""
