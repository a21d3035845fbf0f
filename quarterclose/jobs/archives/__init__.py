"""Jobs that ingest zipped quarterly ledgers, extract blocks and publish the income statement."""
