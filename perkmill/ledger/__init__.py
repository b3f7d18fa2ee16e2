"""Cashback ledger storage, database import and export, reporting and auditing."""
