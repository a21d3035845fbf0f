"""Spark jobs that build income statements from health-plan operators' zipped quarterly ledger filings."""

__version__ = "0.1.0"
