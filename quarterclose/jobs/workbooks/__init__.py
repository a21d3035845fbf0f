"""Jobs that ingest spreadsheets with arbitrary layouts."""
