"""Ledger data quality checks that flag potential errors in statements."""
