"""Jobs on the ingested ledger: typed lines, block movements and profiles."""
