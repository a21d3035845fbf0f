"""Jobs that compute and publish income statements from the landed ledger."""
