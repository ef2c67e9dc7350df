"""Structured Streaming versions of the ledger and payroll jobs."""
